-- What loading every landed run does to each run of the raw tables.
-- uses: landed_runs, stored_lineage
SELECT
    dataset, run_date,
    CASE
        WHEN sound IS NULL THEN 'kept' WHEN NOT sound THEN 'rejected' WHEN old_rows > 0 THEN 'replaced' ELSE 'added'
    END AS outcome,
    coalesce(old_rows, 0) AS rows_before,
    if(sound, landed_rows, rows_before) AS rows_after,
    if(sound, landed_providers, coalesce(old_providers, 0)) AS providers_after
FROM landed_runs
NATURAL FULL JOIN (
    SELECT dataset, run_date, count(*) AS old_rows, count(DISTINCT provider) AS old_providers
    FROM stored_lineage
    GROUP BY ALL
)
