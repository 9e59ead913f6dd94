-- Stored rows against the newest manifest of each scan.
-- uses: stored_lineage
SELECT
    dataset, run_date,
    coalesce(claimed, 0)::BIGINT AS manifest_rows,
    coalesce(found, 0) AS stored_rows,
    stored_rows - manifest_rows AS difference,
    difference = 0 AS reconciled
FROM (
    SELECT dataset, run_date, sum(row_count) AS claimed
    FROM (
        SELECT DISTINCT ON (dataset, run_date, source_id) * FROM run_manifests ORDER BY ingested_at DESC, row_count DESC
    )
    GROUP BY ALL
)
FULL JOIN (SELECT dataset, run_date, count(*) AS found FROM stored_lineage GROUP BY ALL) USING (dataset, run_date)
