-- The cheapest and dearest current charge for each DRG that several hospitals of a city bill.
-- uses: latest_charges
SELECT
    state,
    translate(trim(provider_city, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS city,
    drg_code,
    count(*) AS hospitals,
    min(avg_submitted_charge) AS min_charge,
    max(avg_submitted_charge) AS max_charge,
    first(provider_ccn ORDER BY charge, provider_ccn) AS cheapest_ccn,
    first(provider_ccn ORDER BY charge DESC, provider_ccn) AS dearest_ccn,
    round((max(charge) * 100 * 1000)::HUGEINT
        // nullif((min(charge) * 100)::HUGEINT, 0) * 0.001, 2)::DECIMAL(18, 2) AS price_ratio,
    max(charge) >= 10 * min(charge) AS tenfold
FROM latest_charges
WHERE state IS NOT NULL AND city <> ''
GROUP BY ALL
HAVING hospitals >= 2
