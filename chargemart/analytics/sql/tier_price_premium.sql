-- The mean current charge of each tier, per DRG and state.
-- uses: current_prices
SELECT
    drg_code, state,
    sum(tier_rows)::BIGINT AS hospitals,
    max(mean_charge) FILTER (rating_tier = 'High') AS high_charge,
    max(mean_charge) FILTER (rating_tier = 'Average') AS average_charge,
    max(mean_charge) FILTER (rating_tier = 'Low') AS low_charge,
    max(mean_charge) FILTER (rating_tier = 'Not Rated') AS not_rated_charge,
    (high_charge - low_charge)::DECIMAL(13, 2) AS high_premium
FROM (
    SELECT
        drg_code, state, rating_tier,
        count(*) AS tier_rows,
        round((sum(avg_submitted_charge) * 1000)::HUGEINT
            // nullif(count(avg_submitted_charge), 0) * 0.001, 2)::DECIMAL(12, 2) AS mean_charge
    FROM current_prices
    WHERE state IS NOT NULL
    GROUP BY ALL
)
GROUP BY drg_code, state
