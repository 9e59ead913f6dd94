-- The report over the refreshed raw tables.
-- uses: refreshed_charges, refreshed_hospitals
-- replaces: raw_inpatient_charges, raw_hospital_info
WITH
    raw_inpatient_charges AS (FROM refreshed_charges),
    raw_hospital_info AS (FROM refreshed_hospitals)
SELECT * FROM (${charge_variation_report})
