-- The report over the newest clean run, with the least dimension row of each key.
-- uses: latest_charges
-- replaces: stage_charges, dim_hospital, dim_drg
WITH
    stage_charges AS (FROM latest_charges),
    dim_hospital AS (SELECT DISTINCT ON (provider_ccn) * FROM (${dim_hospital}) ORDER BY ALL NULLS FIRST),
    dim_drg AS (SELECT DISTINCT ON (drg_code) * FROM (${dim_drg}) ORDER BY ALL NULLS FIRST)
SELECT * FROM (${charge_variation_report})
