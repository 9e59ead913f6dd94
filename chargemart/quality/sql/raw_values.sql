-- Every source value of both raw tables, one per row.
SELECT 'raw_inpatient_charges' AS table_name, _run_date AS run_date, column_name, raw_value
FROM raw_inpatient_charges UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS('^[a-z]')))
UNION ALL
SELECT 'raw_hospital_info', _run_date, column_name, raw_value
FROM raw_hospital_info UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS('^[a-z]')))
