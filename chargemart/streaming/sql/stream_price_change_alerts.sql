-- The clean charges that differ by a quarter or more from the pair's last earlier one.
-- uses: clean_charges
SELECT
    later.provider_ccn, later.drg_code, later.run_date,
    earlier.run_date AS previous_run_date,
    earlier.avg_submitted_charge AS old_charge,
    later.avg_submitted_charge AS new_charge,
    round(((new_charge - old_charge)::DECIMAL(24, 2) * 10000 * 1000)::HUGEINT
        // nullif((old_charge * 100)::HUGEINT, 0) * 0.001, 2)::DECIMAL(18, 2) AS change_pct
FROM clean_charges later
ASOF JOIN clean_charges earlier
    ON later.provider_ccn = earlier.provider_ccn AND later.drg_code = earlier.drg_code
    AND later.run_date > earlier.run_date
WHERE 4 * abs(new_charge - old_charge) >= old_charge
