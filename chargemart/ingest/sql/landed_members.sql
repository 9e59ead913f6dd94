-- Every member of every landed record, and whether its dataset's raw table has a source column for it.
-- uses: landed_records
SELECT members.*, known.column_name IS NOT NULL AS is_known
FROM (
    SELECT
        dataset, run_date, source_id, file_name,
        unnest(json_keys(record)) AS field_name,
        unnest(json_type(record, '$.*')) AS value_type
    FROM landed_records
) members
LEFT JOIN (
    SELECT 'inpatient' AS dataset, column_name FROM (DESCRIBE SELECT COLUMNS('^[a-z]') FROM raw_inpatient_charges)
    UNION ALL
    SELECT 'hospital_info', column_name FROM (DESCRIBE SELECT COLUMNS('^[a-z]') FROM raw_hospital_info)
) known ON known.dataset = members.dataset AND known.column_name = lower(field_name)
