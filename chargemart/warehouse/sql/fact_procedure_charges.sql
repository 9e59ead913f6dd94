-- Each staged charge with its key and derived measures. Here and elsewhere, quotients are cut off after three
-- decimals in whole-number arithmetic and only then rounded, because DuckDB divides decimals as doubles.
-- uses: stage_charges
SELECT
    md5(array_to_string([coalesce(part, '_dbt_utils_surrogate_key_null_') FOR part IN [provider_ccn, drg_code]], '-'))
        AS charge_id,
    provider_ccn, drg_code, run_date, total_discharges, avg_submitted_charge, avg_total_payment, avg_medicare_payment,
    (total_discharges * avg_total_payment::DECIMAL(23, 2))::DECIMAL(23, 2) AS est_total_revenue,
    (avg_submitted_charge - avg_medicare_payment)::DECIMAL(13, 2) AS charge_to_payment_gap,
    round((avg_medicare_payment::DECIMAL(24, 2) * 10000 * 1000)::HUGEINT
        // nullif((avg_submitted_charge * 100)::HUGEINT, 0) * 0.001, 2)::DECIMAL(18, 2) AS medicare_pct_of_charge
FROM stage_charges
