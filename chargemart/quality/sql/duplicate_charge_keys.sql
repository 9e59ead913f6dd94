-- The first ten keys that repeat within a run.
SELECT rndrng_prvdr_ccn, drg_cd, _run_date, count(*) AS row_count
FROM raw_inpatient_charges
GROUP BY ALL
HAVING row_count > 1
ORDER BY ALL NULLS FIRST
LIMIT 10
