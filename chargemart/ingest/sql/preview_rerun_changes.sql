-- The keys whose rows differ between a stored run and the readable pages landed for it.
-- uses: landed_runs, landed_records
WITH stored AS (
    SELECT 'inpatient' AS dataset, _run_date AS run_date, [*COLUMNS('^[a-z]')] AS texts FROM raw_inpatient_charges
    UNION ALL
    SELECT 'hospital_info', _run_date, [*COLUMNS('^[a-z]')] FROM raw_hospital_info
), source_columns AS (
    SELECT 'inpatient' AS dataset, list(column_name) AS names
    FROM (DESCRIBE SELECT COLUMNS('^[a-z]') FROM raw_inpatient_charges)
    UNION ALL
    SELECT 'hospital_info', list(column_name) FROM (DESCRIBE SELECT COLUMNS('^[a-z]') FROM raw_hospital_info)
), both_sides AS (
    SELECT *, false AS is_new FROM stored
    UNION ALL
    SELECT dataset, run_date, [fields[name] FOR name IN names], true FROM landed_records NATURAL JOIN source_columns
), keyed AS (
    SELECT
        dataset, run_date, sound, names,
        texts[1] AS provider_ccn,
        texts[list_position(names, 'drg_cd')] AS drg_code,
        coalesce(list(texts ORDER BY texts) FILTER (NOT is_new), []) AS old_texts,
        coalesce(list(texts ORDER BY texts) FILTER (is_new), []) AS new_texts
    FROM both_sides NATURAL JOIN source_columns NATURAL JOIN landed_runs SEMI JOIN stored USING (dataset, run_date)
    GROUP BY ALL
)
SELECT
    dataset, run_date, provider_ccn, drg_code,
    CASE WHEN len(old_texts) = 0 THEN 'added' WHEN len(new_texts) = 0 THEN 'removed' ELSE 'changed' END AS change_type,
    len(old_texts) AS old_rows,
    len(new_texts) AS new_rows,
    CASE WHEN change_type = 'changed' THEN coalesce(array_to_string([
        name FOR name, place IN names
        IF list_sort(list_distinct([[texts[place]] FOR texts IN old_texts]))
            IS DISTINCT FROM list_sort(list_distinct([[texts[place]] FOR texts IN new_texts]))
    ], ','), '') END AS changed_columns,
    sound AS loadable
FROM keyed
WHERE old_texts IS DISTINCT FROM new_texts
