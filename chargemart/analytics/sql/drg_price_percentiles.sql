-- Interpolated percentiles of each DRG's current charges.
-- uses: latest_charges
SELECT
    drg_code,
    count(*) AS hospitals,
    quantile_cont(charge::DOUBLE, 0.10) AS p10,
    quantile_cont(charge::DOUBLE, 0.25) AS p25,
    quantile_cont(charge::DOUBLE, 0.50) AS p50,
    quantile_cont(charge::DOUBLE, 0.75) AS p75,
    quantile_cont(charge::DOUBLE, 0.90) AS p90,
    p90 / p10 AS p90_to_p10
FROM latest_charges
GROUP BY drg_code
