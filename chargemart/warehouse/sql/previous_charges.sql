-- The clean charges of every run but the last, dated by the run that follows it.
-- uses: clean_charges
SELECT clean_charges.* REPLACE (next_run AS run_date)
FROM clean_charges
JOIN (SELECT run_date, lead(run_date) OVER (ORDER BY run_date) AS next_run FROM clean_charges GROUP BY run_date)
    USING (run_date)
WHERE next_run IS NOT NULL
