-- Charges by DRG, description, state and tier.
-- uses: hospital_facts, dim_drg
SELECT
    drg_code, drg_description, state, rating_tier,
    count(DISTINCT provider_ccn) AS hospital_count,
    sum(total_discharges)::BIGINT AS total_discharges,
    round((sum(avg_submitted_charge) * 1000)::HUGEINT
        // nullif(count(avg_submitted_charge), 0) * 0.001, 2)::DECIMAL(12, 2) AS avg_charge,
    min(avg_submitted_charge) AS min_charge,
    max(avg_submitted_charge) AS max_charge,
    (max_charge - min_charge)::DECIMAL(13, 2) AS charge_range,
    round((sum(avg_medicare_payment) * 1000)::HUGEINT
        // nullif(count(avg_medicare_payment), 0) * 0.001, 2)::DECIMAL(12, 2) AS avg_medicare_payment,
    round((sum(medicare_pct_of_charge) * 1000)::HUGEINT
        // nullif(count(medicare_pct_of_charge), 0) * 0.001, 2)::DECIMAL(18, 2) AS avg_medicare_pct
FROM hospital_facts NATURAL JOIN dim_drg
GROUP BY drg_code, drg_description, state, rating_tier
