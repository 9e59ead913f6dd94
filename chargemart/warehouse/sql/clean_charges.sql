-- The least passing row of each hospital, DRG and run.
-- uses: stage_charges
SELECT *
FROM stage_charges
WHERE provider_ccn IS NOT NULL AND drg_code IS NOT NULL
    AND total_discharges >= 0 AND avg_submitted_charge > 0 AND avg_medicare_payment > 0
QUALIFY 1 = row_number() OVER (
    PARTITION BY provider_ccn, drg_code, run_date
    ORDER BY provider_name NULLS FIRST, provider_city NULLS FIRST, provider_street NULLS FIRST,
        provider_state NULLS FIRST, provider_state_fips NULLS FIRST, provider_zip NULLS FIRST, ruca_code NULLS FIRST,
        ruca_description NULLS FIRST, drg_description NULLS FIRST,
        total_discharges, avg_submitted_charge, avg_total_payment NULLS FIRST, avg_medicare_payment
)
