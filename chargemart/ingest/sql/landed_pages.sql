-- Each landed page with its records, which are null unless it is a JSON array of objects.
SELECT
    dataset, run_date, source_id, file_name,
    CASE WHEN json_type(document) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(document, '$[*]'))
        THEN json_extract(document, '$[*]') END AS records
FROM (SELECT *, CASE WHEN json_valid(file_text) THEN file_text END AS document FROM landed_files)
WHERE file_name GLOB 'page_*.json'
