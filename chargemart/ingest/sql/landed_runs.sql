-- Each landed run: whether it can be loaded, and the records and providers it would store.
-- uses: audit_landed_folders, landed_records
SELECT dataset, run_date, sound, landed_rows, coalesce(providers, 0) AS landed_providers
FROM (
    SELECT dataset, run_date, bool_and(status = 'ok') AS sound, sum(record_count)::BIGINT AS landed_rows
    FROM audit_landed_folders
    GROUP BY ALL
)
NATURAL LEFT JOIN (
    SELECT
        dataset, run_date,
        count(DISTINCT fields[if(dataset = 'inpatient', 'rndrng_prvdr_ccn', 'facility_id')]) AS providers
    FROM landed_records
    GROUP BY ALL
)
