-- The staged charges once for each required value they lack.
-- uses: stage_charges
SELECT column_name, provider_ccn, drg_code, run_date, total_discharges, avg_submitted_charge, avg_medicare_payment
FROM (
    SELECT *, unnest([
        CASE WHEN provider_ccn IS NULL THEN 'provider_ccn' END,
        CASE WHEN drg_code IS NULL THEN 'drg_code' END,
        CASE WHEN total_discharges IS NULL THEN 'total_discharges' END,
        CASE WHEN avg_submitted_charge IS NULL THEN 'avg_submitted_charge' END,
        CASE WHEN avg_medicare_payment IS NULL THEN 'avg_medicare_payment' END
    ]) AS column_name
    FROM stage_charges
)
WHERE column_name IS NOT NULL
