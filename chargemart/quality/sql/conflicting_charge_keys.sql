-- Every complete key that repeats within a run, with its versions and loads.
SELECT
    rndrng_prvdr_ccn, drg_cd, _run_date,
    count(*) AS row_count,
    count(DISTINCT source_values) AS versions,
    versions > 1 AS conflicting,
    count(DISTINCT _loaded_at) AS loads
FROM (SELECT *, list_value(*COLUMNS('^[a-z]')) AS source_values FROM raw_inpatient_charges)
WHERE rndrng_prvdr_ccn IS NOT NULL AND drg_cd IS NOT NULL
GROUP BY rndrng_prvdr_ccn, drg_cd, _run_date
HAVING row_count > 1
