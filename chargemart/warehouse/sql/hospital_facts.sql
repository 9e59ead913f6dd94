-- Every pair of a fact and a dimension row of its provider.
-- uses: fact_procedure_charges, dim_hospital
SELECT * FROM fact_procedure_charges NATURAL JOIN dim_hospital
