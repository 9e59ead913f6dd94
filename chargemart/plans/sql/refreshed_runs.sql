-- The newest fetched run of each dataset, if all their scans are complete, have records and hold only known fields.
-- uses: ingest_api_runs, scanned_records
WITH newest AS (SELECT dataset, max(run_date) AS run_date FROM api_responses GROUP BY ALL)
SELECT * FROM newest
WHERE NOT EXISTS (FROM ingest_api_runs NATURAL JOIN newest WHERE status = 'failed' OR row_count = 0)
    AND NOT EXISTS (
        SELECT dataset, unnest(map_keys(fields)) FROM scanned_records NATURAL JOIN newest
        EXCEPT SELECT 'inpatient', column_name FROM (DESCRIBE SELECT COLUMNS('^[a-z]') FROM raw_inpatient_charges)
        EXCEPT SELECT 'hospital_info', column_name FROM (DESCRIBE SELECT COLUMNS('^[a-z]') FROM raw_hospital_info)
    )
