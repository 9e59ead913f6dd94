-- Each hospital's five DRGs with the most revenue.
-- uses: latest_charges
SELECT
    provider_ccn,
    (row_number() OVER (PARTITION BY provider_ccn ORDER BY revenue DESC, drg_code))::INTEGER AS revenue_rank,
    drg_code, drg_description,
    revenue::DECIMAL(23, 2) AS est_total_revenue,
    revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY provider_ccn), 0) AS revenue_share
FROM (SELECT *, avg_total_payment::DECIMAL(20, 2) * total_discharges AS revenue FROM latest_charges)
WHERE avg_total_payment > 0
QUALIFY revenue_rank <= 5
