-- The ten DRGs whose report cells span the widest range.
-- uses: charge_variation_report
SELECT
    drg_code, drg_description,
    sum(total_discharges)::BIGINT AS national_volume,
    round((sum(avg_charge) * 1000)::HUGEINT
        // nullif(count(avg_charge), 0) * 0.001, 0)::DECIMAL(12, 0) AS national_avg_charge,
    (max(max_charge) - min(min_charge))::DECIMAL(12, 0) AS max_spread_usd
FROM charge_variation_report
GROUP BY ALL
ORDER BY max_spread_usd DESC NULLS FIRST, drg_code, drg_description NULLS FIRST
LIMIT 10
