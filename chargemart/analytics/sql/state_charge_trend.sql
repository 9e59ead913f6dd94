-- Each state's chained index over the pairs that are in both of two successive runs.
-- uses: clean_charges, previous_charges
SELECT *, 100 * coalesce(product(link_ratio) OVER (PARTITION BY state ORDER BY run_date), 1) AS chained_index
FROM (
    SELECT
        later.provider_state AS state,
        run_date,
        count(earlier.drg_code) AS matched_pairs,
        sum(later.avg_submitted_charge::DOUBLE * earlier.total_discharges)
            / nullif(sum(earlier.avg_submitted_charge::DOUBLE * earlier.total_discharges), 0) AS link_ratio
    FROM clean_charges later LEFT JOIN previous_charges earlier USING (run_date, provider_ccn, drg_code)
    WHERE later.provider_state IS NOT NULL
    GROUP BY ALL
)
