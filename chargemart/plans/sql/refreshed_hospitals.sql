-- The raw hospitals with the refreshed run in place of its stored rows.
-- uses: refreshed_runs, scan_paged_hospitals
WITH loaded AS (SELECT run_date FROM refreshed_runs WHERE dataset = 'hospital_info')
SELECT * FROM raw_hospital_info WHERE _run_date NOT IN (FROM loaded)
UNION ALL
SELECT * EXCLUDE (run_date, source_id, page_no, record_no), printf('page_%04d.json', page_no), run_date, NULL
FROM scan_paged_hospitals
WHERE run_date IN (FROM loaded)
