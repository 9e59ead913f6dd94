-- The cube of current prices over DRG, state and tier.
-- uses: current_prices
SELECT
    grouping(drg_code) = 0 AS by_drg, grouping(state) = 0 AS by_state, grouping(rating_tier) = 0 AS by_tier,
    drg_code, state, rating_tier,
    count(DISTINCT provider_ccn) AS hospital_count,
    sum(total_discharges)::BIGINT AS total_discharges,
    round((sum(avg_submitted_charge) * 1000)::HUGEINT
        // nullif(count(avg_submitted_charge), 0) * 0.001, 2)::DECIMAL(12, 2) AS avg_charge,
    min(avg_submitted_charge) AS min_charge,
    max(avg_submitted_charge) AS max_charge,
    round((sum(avg_medicare_payment) * 1000)::HUGEINT
        // nullif(count(avg_medicare_payment), 0) * 0.001, 2)::DECIMAL(12, 2) AS avg_medicare_payment
FROM current_prices
GROUP BY CUBE (drg_code, state, rating_tier)
HAVING count(*) > 0
