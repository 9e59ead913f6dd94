-- Means per rating tier over all pairs of fact and hospital.
-- uses: hospital_facts
SELECT
    rating_tier,
    count(DISTINCT provider_ccn) AS hospitals,
    round((sum(avg_submitted_charge) * 1000)::HUGEINT
        // nullif(count(avg_submitted_charge), 0) * 0.001, 0)::DECIMAL(12, 0) AS avg_charge,
    round((sum(avg_medicare_payment) * 1000)::HUGEINT
        // nullif(count(avg_medicare_payment), 0) * 0.001, 0)::DECIMAL(12, 0) AS avg_medicare_payment,
    round((sum(medicare_pct_of_charge) * 1000)::HUGEINT
        // nullif(count(medicare_pct_of_charge), 0) * 0.001, 1)::DECIMAL(18, 1) AS avg_medicare_pct
FROM hospital_facts
GROUP BY rating_tier
ORDER BY avg_charge DESC NULLS FIRST, rating_tier
