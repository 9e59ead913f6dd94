-- The failures of each data test.
-- uses: stage_charges, stage_hospitals, dim_hospital, fact_procedure_charges
-- uses: unique_violations, accepted_value_violations
SELECT *, failures = 0 AS passed
FROM (
    SELECT 'raw_inpatient_charges', 'rndrng_prvdr_ccn', 'not_null', count(*)
        FROM raw_inpatient_charges WHERE rndrng_prvdr_ccn IS NULL
    UNION ALL SELECT 'raw_inpatient_charges', 'drg_cd', 'not_null', count(*)
        FROM raw_inpatient_charges WHERE drg_cd IS NULL
    UNION ALL SELECT 'raw_hospital_info', 'facility_id', 'not_null', count(*)
        FROM raw_hospital_info WHERE facility_id IS NULL
    UNION ALL SELECT 'stage_charges', 'provider_ccn', 'not_null', count(*)
        FROM stage_charges WHERE provider_ccn IS NULL
    UNION ALL SELECT 'stage_charges', 'drg_code', 'not_null', count(*)
        FROM stage_charges WHERE drg_code IS NULL
    UNION ALL SELECT 'stage_charges', 'total_discharges', 'not_null', count(*)
        FROM stage_charges WHERE total_discharges IS NULL
    UNION ALL SELECT 'stage_charges', 'avg_submitted_charge', 'not_null', count(*)
        FROM stage_charges WHERE avg_submitted_charge IS NULL
    UNION ALL SELECT 'stage_charges', 'avg_medicare_payment', 'not_null', count(*)
        FROM stage_charges WHERE avg_medicare_payment IS NULL
    UNION ALL SELECT 'stage_charges', 'total_discharges', 'not_negative', count(*)
        FROM stage_charges WHERE total_discharges < 0
    UNION ALL SELECT 'stage_charges', 'avg_submitted_charge', 'positive', count(*)
        FROM stage_charges WHERE avg_submitted_charge <= 0
    UNION ALL SELECT 'stage_charges', 'avg_medicare_payment', 'positive', count(*)
        FROM stage_charges WHERE avg_medicare_payment <= 0
    UNION ALL SELECT 'stage_hospitals', 'provider_ccn', 'not_null', count(*)
        FROM stage_hospitals WHERE provider_ccn IS NULL
    UNION ALL SELECT 'stage_hospitals', 'provider_ccn', 'unique', count(*)
        FROM unique_violations WHERE table_name = 'stage_hospitals'
    UNION ALL SELECT 'stage_hospitals', 'overall_rating', 'accepted_values', count(*)
        FROM accepted_value_violations WHERE table_name = 'stage_hospitals'
    UNION ALL SELECT 'dim_hospital', 'provider_ccn', 'not_null', count(*)
        FROM dim_hospital WHERE provider_ccn IS NULL
    UNION ALL SELECT 'dim_hospital', 'provider_ccn', 'unique', count(*)
        FROM unique_violations WHERE table_name = 'dim_hospital'
    UNION ALL SELECT 'dim_hospital', 'rating_tier', 'accepted_values', count(*)
        FROM accepted_value_violations WHERE table_name = 'dim_hospital'
    UNION ALL SELECT 'fact_procedure_charges', 'charge_id', 'not_null', count(*)
        FROM fact_procedure_charges WHERE charge_id IS NULL
    UNION ALL SELECT 'fact_procedure_charges', 'charge_id', 'unique', count(*)
        FROM unique_violations WHERE table_name = 'fact_procedure_charges'
    UNION ALL SELECT 'fact_procedure_charges', 'total_discharges', 'not_negative', count(*)
        FROM fact_procedure_charges WHERE total_discharges < 0
    UNION ALL SELECT 'fact_procedure_charges', 'avg_submitted_charge', 'positive', count(*)
        FROM fact_procedure_charges WHERE avg_submitted_charge <= 0
) results(table_name, column_name, rule, failures)
