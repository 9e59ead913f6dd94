-- The run, load and provider of every raw row.
SELECT 'inpatient' AS dataset, _run_date AS run_date, _loaded_at AS loaded_at, rndrng_prvdr_ccn AS provider
FROM raw_inpatient_charges
UNION ALL
SELECT 'hospital_info', _run_date, _loaded_at, facility_id FROM raw_hospital_info
