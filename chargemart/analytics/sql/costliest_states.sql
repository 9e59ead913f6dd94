-- The fifteen states with the highest mean of report cells.
-- uses: charge_variation_report, dim_hospital
SELECT
    state,
    (SELECT count(DISTINCT provider_ccn) FROM dim_hospital h WHERE h.state IS NOT DISTINCT FROM r.state) AS hospitals,
    round((sum(avg_charge) * 1000)::HUGEINT // nullif(count(avg_charge), 0) * 0.001, 0)::DECIMAL(12, 0) AS avg_charge,
    round((sum(avg_medicare_pct) * 1000)::HUGEINT
        // nullif(count(avg_medicare_pct), 0) * 0.001, 1)::DECIMAL(18, 1) AS avg_medicare_pct
FROM charge_variation_report r
GROUP BY state
ORDER BY 3 DESC NULLS FIRST, state NULLS FIRST
LIMIT 15
