-- The staged charges once for each number that is out of range.
-- uses: stage_charges
SELECT column_name, provider_ccn, drg_code, run_date, bad_value::DECIMAL(12, 2) AS bad_value
FROM stage_charges UNPIVOT (bad_value FOR column_name IN (total_discharges, avg_submitted_charge, avg_medicare_payment))
WHERE bad_value < 0 OR bad_value = 0 AND column_name <> 'total_discharges'
