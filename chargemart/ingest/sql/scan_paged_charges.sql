-- The charge records of complete scans.
-- uses: scanned_records
SELECT
    run_date, source_id, page_no, record_no,
    fields['rndrng_prvdr_ccn'] AS rndrng_prvdr_ccn,
    fields['rndrng_prvdr_org_name'] AS rndrng_prvdr_org_name,
    fields['rndrng_prvdr_city'] AS rndrng_prvdr_city,
    fields['rndrng_prvdr_st'] AS rndrng_prvdr_st,
    fields['rndrng_prvdr_state_abrvtn'] AS rndrng_prvdr_state_abrvtn,
    fields['rndrng_prvdr_state_fips'] AS rndrng_prvdr_state_fips,
    fields['rndrng_prvdr_zip5'] AS rndrng_prvdr_zip5,
    fields['rndrng_prvdr_ruca'] AS rndrng_prvdr_ruca,
    fields['rndrng_prvdr_ruca_desc'] AS rndrng_prvdr_ruca_desc,
    fields['drg_cd'] AS drg_cd,
    fields['drg_desc'] AS drg_desc,
    fields['tot_dschrgs'] AS tot_dschrgs,
    fields['avg_submtd_cvrd_chrg'] AS avg_submtd_cvrd_chrg,
    fields['avg_tot_pymt_amt'] AS avg_tot_pymt_amt,
    fields['avg_mdcr_pymt_amt'] AS avg_mdcr_pymt_amt
FROM scanned_records
WHERE dataset = 'inpatient'
