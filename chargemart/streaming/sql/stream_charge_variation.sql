-- Figures over the distinct staged charges, per run, DRG, state and tier.
-- uses: stage_charges, listed_hospitals
SELECT
    charges.run_date, drg_code, provider_state AS state, coalesce(tier, 'Not Rated') AS rating_tier,
    count(DISTINCT provider_ccn) AS hospital_count,
    sum(total_discharges)::BIGINT AS total_discharges,
    round((sum(avg_submitted_charge) * 1000)::HUGEINT
        // nullif(count(avg_submitted_charge), 0) * 0.001, 2)::DECIMAL(12, 2) AS avg_charge,
    min(avg_submitted_charge) AS min_charge,
    max(avg_submitted_charge) AS max_charge
FROM (SELECT DISTINCT * FROM stage_charges WHERE provider_ccn IS NOT NULL AND drg_code IS NOT NULL) charges
LEFT JOIN listed_hospitals USING (provider_ccn)
GROUP BY ALL
