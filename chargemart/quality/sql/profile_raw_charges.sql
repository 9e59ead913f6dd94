-- The size, variety and span of the raw charges.
SELECT
    count(*) AS total_rows, count(DISTINCT rndrng_prvdr_ccn) AS hospitals, count(DISTINCT drg_cd) AS drgs,
    min(_run_date) AS min_run_date, max(_run_date) AS max_run_date
FROM raw_inpatient_charges
