-- The readable charge rows, renamed in order and typed.
-- uses: judged_charges
SELECT
    provider_ccn, provider_name, provider_city, provider_street, provider_state, provider_state_fips,
    provider_zip, ruca_code, ruca_description, drg_code, drg_description,
    total_discharges, avg_submitted_charge, avg_total_payment, avg_medicare_payment,
    CAST(_run_date AS DATE) AS run_date
FROM judged_charges AS judged(
    provider_ccn, provider_name, provider_city, provider_street, provider_state, provider_state_fips,
    provider_zip, ruca_code, ruca_description, drg_code, drg_description
)
WHERE verdict <> 'unreadable'
