-- Nulls, blanks, distinct values and the greatest length of each raw column and run.
-- uses: raw_values
SELECT
    table_name, run_date, column_name,
    count(*) AS row_count,
    count(*) - count(raw_value) AS null_count,
    count(*) FILTER (regexp_full_match(raw_value, ' *')) AS blank_count,
    count(DISTINCT raw_value) AS distinct_count,
    max(length(raw_value))::INTEGER AS max_length
FROM raw_values
GROUP BY ALL
