-- The fact row of each pair's newest clean run, with the span of its runs.
-- uses: clean_charges
-- replaces: stage_charges
WITH stage_charges AS (FROM clean_charges)
SELECT
    *,
    min(run_date) OVER pair AS first_run_date,
    count(*) OVER pair AS runs_seen,
    run_date = max(run_date) OVER () AS is_current
FROM (${fact_procedure_charges})
WINDOW pair AS (PARTITION BY provider_ccn, drg_code)
QUALIFY run_date = max(run_date) OVER pair
