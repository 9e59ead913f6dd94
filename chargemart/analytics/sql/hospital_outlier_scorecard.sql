-- Each hospital with a current charge above three times its peers' mean.
-- uses: latest_charges
SELECT
    provider_ccn, drgs,
    count(*) AS outlier_drgs,
    first(drg_code ORDER BY ratio DESC, drg_code) AS worst_drg,
    max(ratio) AS worst_ratio,
    sum((charge - peer_total / peer_rows) * total_discharges) AS excess_billed
FROM (
    SELECT
        *,
        count(*) OVER (PARTITION BY provider_ccn) AS drgs,
        sum(charge) OVER peers AS peer_total,
        count(*) OVER peers AS peer_rows,
        round((charge * peer_rows * 100 * 1000)::HUGEINT
            // nullif((peer_total * 100)::HUGEINT, 0) * 0.001, 2)::DECIMAL(18, 2) AS ratio
    FROM latest_charges
    WHERE state IS NOT NULL
    WINDOW peers AS (PARTITION BY drg_code, state)
)
WHERE charge * peer_rows > 3 * peer_total
GROUP BY ALL
