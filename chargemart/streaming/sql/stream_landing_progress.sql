-- How much of each run has landed, and whether all of it is sound.
-- uses: audit_landed_folders
SELECT
    dataset, run_date,
    count(*) AS folders,
    count(*) FILTER (status = 'ok') AS ok_folders,
    sum(page_count)::BIGINT AS page_count,
    sum(record_count)::BIGINT AS record_count,
    folders = ok_folders AS ready,
    max(modified_at) AS last_modified_at
FROM audit_landed_folders
NATURAL JOIN (
    SELECT dataset, run_date, make_timestamp(epoch_us(max(modified_at))) AS modified_at FROM landed_files GROUP BY ALL
)
GROUP BY dataset, run_date
