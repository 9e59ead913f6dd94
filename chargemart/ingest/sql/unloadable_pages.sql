-- The pages that are unreadable, and those with a field that has no raw column.
-- uses: landed_pages, landed_members
SELECT dataset, run_date, source_id, file_name, 'bad_page' AS fault, NULL::VARCHAR AS new_field
FROM landed_pages
WHERE records IS NULL
UNION ALL
SELECT dataset, run_date, source_id, file_name, 'new_field', min(field_name)
FROM landed_members
WHERE NOT is_known
GROUP BY ALL
