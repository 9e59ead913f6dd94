-- The pairs that each run adds, removes or changes.
-- uses: clean_charges, previous_charges
SELECT
    run_date, provider_ccn, drg_code,
    CASE WHEN earlier.drg_code IS NULL THEN 'added' WHEN later.drg_code IS NULL THEN 'removed' ELSE 'changed' END
        AS change_type,
    earlier.avg_submitted_charge AS old_charge, later.avg_submitted_charge AS new_charge,
    earlier.total_discharges AS old_discharges, later.total_discharges AS new_discharges
FROM previous_charges earlier FULL JOIN clean_charges later USING (run_date, provider_ccn, drg_code)
WHERE run_date > (SELECT min(run_date) FROM clean_charges)
    AND (earlier.total_discharges IS DISTINCT FROM later.total_discharges
        OR earlier.avg_submitted_charge IS DISTINCT FROM later.avg_submitted_charge
        OR earlier.avg_total_payment IS DISTINCT FROM later.avg_total_payment
        OR earlier.avg_medicare_payment IS DISTINCT FROM later.avg_medicare_payment)
