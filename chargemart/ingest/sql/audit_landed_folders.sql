-- Each landed folder with its counts and its first fault.
-- uses: landed_pages, landed_members
SELECT
    dataset, run_date, source_id,
    coalesce(pages, 0) AS page_count,
    coalesce(records, 0)::BIGINT AS record_count,
    try_cast(regexp_extract((manifest -> 'rows')::VARCHAR, '^-?\d+$') AS BIGINT) AS manifest_rows,
    CASE
        WHEN page_count = 0 THEN 'no_pages'
        WHEN readable_pages < pages THEN 'bad_page'
        WHEN NOT all_known THEN 'new_field'
        WHEN manifest_rows IS NULL THEN 'no_manifest'
        WHEN manifest_rows <> record_count THEN 'count_mismatch'
        ELSE 'ok'
    END AS status
FROM (
    SELECT
        dataset, run_date, source_id,
        max(file_text) FILTER (file_name = '_manifest.json' AND json_valid(file_text)) AS manifest
    FROM landed_files
    GROUP BY ALL
)
NATURAL LEFT JOIN (
    SELECT
        dataset, run_date, source_id, count(*) AS pages, count(records) AS readable_pages, sum(len(records)) AS records
    FROM landed_pages
    GROUP BY ALL
)
NATURAL LEFT JOIN (
    SELECT dataset, run_date, source_id, bool_and(is_known) AS all_known FROM landed_members GROUP BY ALL
)
