-- A version for each facility's first row and for each later row that differs from the one before.
-- uses: hospital_snapshots
SELECT
    provider_ccn, (row_number() OVER by_run)::INTEGER AS version_no,
    hospital_name, hospital_type, ownership, emergency_services, overall_rating,
    run_date AS valid_from, lead(run_date) OVER by_run AS valid_to
FROM (
    SELECT *, [hospital_name, hospital_type, ownership, emergency_services, overall_rating::VARCHAR] AS tracked
    FROM hospital_snapshots
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY provider_ccn ORDER BY run_date)
)
WINDOW by_run AS (PARTITION BY provider_ccn ORDER BY run_date)
