-- The size and failed rules of each model.
-- uses: stage_charges, stage_hospitals, dim_hospital, dim_drg, fact_procedure_charges, charge_variation_report
-- uses: run_data_checks
SELECT
    model, kind, row_count,
    discharges::BIGINT AS total_discharges,
    (SELECT count(*) FROM run_data_checks WHERE table_name = model AND NOT passed) AS failed_rules
FROM (
    SELECT 'stage_charges', 'view', count(*), sum(total_discharges) FROM stage_charges
    UNION ALL SELECT 'stage_hospitals', 'view', count(*), NULL FROM stage_hospitals
    UNION ALL SELECT 'dim_hospital', 'table', count(*), NULL FROM dim_hospital
    UNION ALL SELECT 'dim_drg', 'table', count(*), NULL FROM dim_drg
    UNION ALL SELECT 'fact_procedure_charges', 'table', count(*), sum(total_discharges) FROM fact_procedure_charges
    UNION ALL SELECT 'charge_variation_report', 'table', count(*), sum(total_discharges) FROM charge_variation_report
) models(model, kind, row_count, discharges)
