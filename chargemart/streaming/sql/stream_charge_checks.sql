-- The raw charge rows per run and verdict.
-- uses: judged_charges
SELECT _run_date AS run_date, verdict, count(*) AS row_count FROM judged_charges GROUP BY ALL
