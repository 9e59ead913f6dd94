-- Current charges more than one and a half interquartile ranges outside their peers' quartiles.
-- uses: latest_charges
SELECT provider_ccn, drg_code, state, avg_submitted_charge, peers, q1, q3, if(charge > q3, 'high', 'low') AS side
FROM latest_charges
JOIN (
    SELECT
        drg_code, state,
        count(*) AS peers,
        list_sort(list(avg_submitted_charge))[ceil(peers / 4)::BIGINT] AS q1,
        list_sort(list(avg_submitted_charge))[ceil(3 * peers / 4)::BIGINT] AS q3
    FROM latest_charges
    GROUP BY drg_code, state
) USING (drg_code, state)
WHERE peers >= 5 AND charge NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
