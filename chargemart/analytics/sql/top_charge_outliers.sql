-- The twenty charges furthest above three times the mean of their DRG and state.
-- uses: hospital_facts, dim_drg
SELECT
    hospital_name, city, state, overall_rating, drg_code, drg_description, avg_submitted_charge,
    round((peer_total * 1000)::HUGEINT // nullif(peer_rows, 0) * 0.001, 0)::DECIMAL(12, 0) AS state_avg,
    round((scaled * 100 * 1000)::HUGEINT
        // nullif((peer_total * 100)::HUGEINT, 0) * 0.001, 2)::DECIMAL(24, 2) AS ratio_to_state_avg
FROM (
    SELECT
        *,
        sum(avg_submitted_charge) OVER peers AS peer_total,
        count(avg_submitted_charge) OVER peers AS peer_rows,
        avg_submitted_charge * peer_rows AS scaled
    FROM hospital_facts
    WINDOW peers AS (PARTITION BY drg_code, state)
) NATURAL JOIN dim_drg
WHERE state IS NOT NULL AND scaled > 3 * peer_total
ORDER BY ratio_to_state_avg DESC NULLS FIRST, provider_ccn, drg_code, hospital_name NULLS FIRST, city NULLS FIRST,
    state, overall_rating NULLS FIRST, drg_description NULLS FIRST, avg_submitted_charge
LIMIT 20
