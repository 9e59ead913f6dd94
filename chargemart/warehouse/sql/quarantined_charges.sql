-- The raw charge rows that fail a test or come after the least passing row of their key.
-- uses: judged_charges
SELECT
    * EXCLUDE (total_discharges, avg_submitted_charge, avg_total_payment, avg_medicare_payment, verdict),
    CASE verdict WHEN 'passed' THEN 'surplus' ELSE verdict END AS reason
FROM judged_charges
QUALIFY verdict <> 'passed' OR 1 < row_number() OVER (
    PARTITION BY verdict, rndrng_prvdr_ccn, drg_cd, _run_date
    ORDER BY rndrng_prvdr_org_name NULLS FIRST, rndrng_prvdr_city NULLS FIRST, rndrng_prvdr_st NULLS FIRST,
        rndrng_prvdr_state_abrvtn NULLS FIRST, rndrng_prvdr_state_fips NULLS FIRST, rndrng_prvdr_zip5 NULLS FIRST,
        rndrng_prvdr_ruca NULLS FIRST, rndrng_prvdr_ruca_desc NULLS FIRST, drg_desc NULLS FIRST,
        total_discharges, avg_submitted_charge, avg_total_payment NULLS FIRST, avg_medicare_payment,
        _loaded_at, _source_file, tot_dschrgs, avg_submtd_cvrd_chrg, avg_tot_pymt_amt, avg_mdcr_pymt_amt
)
