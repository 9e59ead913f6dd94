-- The values that repeat in the three key columns.
-- uses: stage_hospitals, dim_hospital, fact_procedure_charges
SELECT *, count(*) AS occurrences
FROM (
    SELECT 'stage_hospitals', 'provider_ccn', provider_ccn FROM stage_hospitals
    UNION ALL SELECT 'dim_hospital', 'provider_ccn', provider_ccn FROM dim_hospital
    UNION ALL SELECT 'fact_procedure_charges', 'charge_id', charge_id FROM fact_procedure_charges
) tested(table_name, column_name, repeated_value)
WHERE repeated_value IS NOT NULL
GROUP BY ALL
HAVING occurrences > 1
