-- The records of readable pages, with their fields by lower-cased name.
-- uses: landed_pages
SELECT *, map([lower(name) FOR name IN json_keys(record)], json_extract_string(record, '$.*')) AS fields
FROM (SELECT * EXCLUDE (records), unnest(records) AS record FROM landed_pages)
