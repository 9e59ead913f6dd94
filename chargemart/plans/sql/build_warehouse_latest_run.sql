-- The report over the newest raw run alone.
-- uses: newest_raw_charges
-- replaces: raw_inpatient_charges
WITH raw_inpatient_charges AS (FROM newest_raw_charges)
SELECT * FROM (${charge_variation_report})
