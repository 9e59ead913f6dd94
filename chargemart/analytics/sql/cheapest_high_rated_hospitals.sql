-- The three cheapest high-rated hospitals per DRG and state.
-- uses: current_prices
SELECT
    drg_code, state,
    (row_number() OVER (PARTITION BY drg_code, state ORDER BY avg_submitted_charge, provider_ccn))::INTEGER
        AS price_rank,
    provider_ccn, hospital_name, city, overall_rating, avg_submitted_charge, state_avg,
    (state_avg - avg_submitted_charge)::DECIMAL(13, 2) AS saving
FROM current_prices
JOIN (
    SELECT
        drg_code, state,
        round((sum(avg_submitted_charge) * 1000)::HUGEINT
            // nullif(count(avg_submitted_charge), 0) * 0.001, 2)::DECIMAL(12, 2) AS state_avg
    FROM current_prices
    GROUP BY ALL
) USING (drg_code, state)
WHERE rating_tier = 'High'
QUALIFY price_rank <= 3
