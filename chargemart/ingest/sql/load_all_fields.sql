-- Each column that the sound folders of a dataset bring, with its nulls, distinct values and bytes in each run.
-- uses: audit_landed_folders, landed_records
WITH loaded AS (
    SELECT dataset, run_date, fields
    FROM landed_records JOIN audit_landed_folders USING (dataset, run_date, source_id)
    WHERE status IN ('ok', 'new_field') AND record_count = manifest_rows
)
SELECT
    dataset, run_date, column_name,
    count(*) AS row_count,
    count(*) - count(fields[column_name]) AS null_count,
    count(DISTINCT fields[column_name]) AS distinct_count,
    coalesce(sum(strlen(fields[column_name])), 0)::BIGINT AS text_bytes
FROM loaded
JOIN (SELECT DISTINCT dataset, unnest(map_keys(fields)) AS column_name FROM loaded) USING (dataset)
WHERE column_name NOT IN ('_source_file', '_run_date', '_loaded_at')
GROUP BY ALL
