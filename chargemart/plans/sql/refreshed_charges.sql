-- The raw charges with the refreshed run in place of its stored rows.
-- uses: refreshed_runs, scan_paged_charges
WITH loaded AS (SELECT run_date FROM refreshed_runs WHERE dataset = 'inpatient')
SELECT * FROM raw_inpatient_charges WHERE _run_date NOT IN (FROM loaded)
UNION ALL
SELECT * EXCLUDE (run_date, source_id, page_no, record_no), printf('page_%04d.json', page_no), run_date, NULL
FROM scan_paged_charges
WHERE run_date IN (FROM loaded)
