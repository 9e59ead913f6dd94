-- How each scan ends.
-- uses: scanned_pages
SELECT
    dataset, run_date, source_id, source_url, status,
    count(*) FILTER (len(records) > 0) AS page_count,
    coalesce(sum(len(records)), 0)::BIGINT AS row_count
FROM scanned_pages
GROUP BY ALL
