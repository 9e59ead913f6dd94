-- The newest clean run with each hospital's listing attached.
-- uses: latest_charges, listed_hospitals
SELECT
    provider_ccn, drg_code, drg_description, coalesce(hospital_name, provider_name) AS hospital_name,
    provider_city AS city, provider_state AS state, ruca_code, hospital_type, ownership, overall_rating,
    coalesce(tier, 'Not Rated') AS rating_tier,
    total_discharges, avg_submitted_charge, avg_total_payment, avg_medicare_payment, latest_charges.run_date
FROM latest_charges LEFT JOIN listed_hospitals USING (provider_ccn)
