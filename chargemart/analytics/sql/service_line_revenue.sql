-- Current revenue and unpaid charges per description prefix.
-- uses: latest_charges
SELECT *, est_total_revenue::DOUBLE / nullif(sum(est_total_revenue) OVER (), 0) AS revenue_share
FROM (
    SELECT
        regexp_replace(drg_description, '(?s)( .*|.)$', '') AS drg_prefix,
        count(DISTINCT drg_code) AS drgs,
        count(DISTINCT provider_ccn) AS hospitals,
        sum(total_discharges)::BIGINT AS total_discharges,
        sum(coalesce(avg_total_payment, 0)::DECIMAL(20, 2) * total_discharges) AS est_total_revenue,
        sum((charge - avg_medicare_payment) * total_discharges) AS unpaid_charges
    FROM latest_charges
    GROUP BY 1
)
