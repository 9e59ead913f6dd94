-- Dimension keys with several rows, and what a join to them adds.
-- uses: dim_hospital, dim_drg, fact_procedure_charges
SELECT
    dimension, key_value, dimension_rows,
    count(*) AS fact_rows,
    count(*) * (dimension_rows - 1) AS extra_rows,
    (sum(coalesce(total_discharges, 0)) * (dimension_rows - 1))::BIGINT AS extra_discharges
FROM (
    SELECT 'dim_hospital', provider_ccn, count(*) FROM dim_hospital GROUP BY ALL
    UNION ALL SELECT 'dim_drg', drg_code, count(*) FROM dim_drg GROUP BY ALL
) dimensions(dimension, key_value, dimension_rows)
NATURAL JOIN (
    SELECT 'dim_hospital', provider_ccn, total_discharges FROM fact_procedure_charges
    UNION ALL SELECT 'dim_drg', drg_code, total_discharges FROM fact_procedure_charges
) facts(dimension, key_value, total_discharges)
WHERE dimension_rows > 1
GROUP BY dimension, key_value, dimension_rows
