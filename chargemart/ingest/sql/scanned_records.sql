-- The records of complete scans, with their fields by lower-cased name.
-- uses: scanned_pages
SELECT *, map([lower(name) FOR name IN json_keys(record)], json_extract_string(record, '$.*')) AS fields
FROM (
    SELECT
        dataset, run_date, source_id, page_no,
        (generate_subscripts(records, 1) - 1)::INTEGER AS record_no,
        unnest(records) AS record
    FROM scanned_pages
    WHERE status = 'complete'
)
