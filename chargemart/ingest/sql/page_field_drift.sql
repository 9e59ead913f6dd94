-- Each spelling of a field per run.
-- uses: landed_members
SELECT
    dataset, run_date, field_name,
    count(*) AS record_count,
    count(*) FILTER (value_type = 'NULL') AS null_count,
    count(*) FILTER (value_type NOT IN ('NULL', 'VARCHAR')) AS unquoted_count,
    is_known,
    min(run_date) OVER (PARTITION BY dataset, field_name) AS first_run_date
FROM landed_members
GROUP BY dataset, run_date, field_name, is_known
