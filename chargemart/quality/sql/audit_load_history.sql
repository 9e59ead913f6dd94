-- Each load of each run.
-- uses: stored_lineage
WITH loads AS (SELECT dataset, run_date, loaded_at, count(*) AS row_count FROM stored_lineage GROUP BY ALL)
SELECT
    *,
    (row_number() OVER (PARTITION BY dataset, run_date ORDER BY loaded_at))::INTEGER AS load_no,
    (split_part(loaded_at, 'T', 1)::DATE - run_date::DATE)::INTEGER AS days_late,
    EXISTS (
        FROM loads other
        WHERE other.dataset = loads.dataset AND other.run_date > loads.run_date AND other.loaded_at < loads.loaded_at
    ) AS out_of_order
FROM loads
