-- Every raw charge row with its typed numbers and the first test that it fails.
-- uses: readable_amounts
SELECT
    raw.*,
    try_cast(regexp_extract(tot_dschrgs, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS INTEGER) AS total_discharges,
    charge.amount AS avg_submitted_charge,
    payment.amount AS avg_total_payment,
    medicare.amount AS avg_medicare_payment,
    CASE
        WHEN tot_dschrgs IS NOT NULL AND total_discharges IS NULL
            OR avg_submtd_cvrd_chrg IS NOT NULL AND charge.amount IS NULL
            OR avg_tot_pymt_amt IS NOT NULL AND payment.amount IS NULL
            OR avg_mdcr_pymt_amt IS NOT NULL AND medicare.amount IS NULL THEN 'unreadable'
        WHEN rndrng_prvdr_ccn IS NULL OR drg_cd IS NULL THEN 'null_key'
        WHEN total_discharges IS NULL OR charge.amount IS NULL OR medicare.amount IS NULL THEN 'null_measure'
        WHEN total_discharges < 0 OR charge.amount <= 0 OR medicare.amount <= 0 THEN 'out_of_range'
        ELSE 'passed'
    END AS verdict
FROM raw_inpatient_charges raw
LEFT JOIN readable_amounts charge ON charge.text = avg_submtd_cvrd_chrg
LEFT JOIN readable_amounts payment ON payment.text = avg_tot_pymt_amt
LEFT JOIN readable_amounts medicare ON medicare.text = avg_mdcr_pymt_amt
