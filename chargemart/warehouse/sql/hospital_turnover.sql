-- The hospitals that bill in only one of two adjacent runs.
-- uses: clean_charges, previous_charges
SELECT run_date, provider_ccn, change_type, count(*) AS drgs, sum(total_discharges)::BIGINT AS total_discharges
FROM (
    SELECT *, 'started' AS change_type FROM clean_charges ANTI JOIN previous_charges USING (run_date, provider_ccn)
    UNION ALL
    SELECT *, 'stopped' FROM previous_charges ANTI JOIN clean_charges USING (run_date, provider_ccn)
)
WHERE run_date > (SELECT min(run_date) FROM clean_charges)
GROUP BY ALL
