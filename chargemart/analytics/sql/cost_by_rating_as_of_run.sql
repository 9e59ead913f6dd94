-- Means per run and tier, by each hospital's last rating up to that run.
-- uses: clean_charges, hospital_snapshots
SELECT
    c.run_date,
    coalesce(tier, 'Not Rated') AS rating_tier,
    count(DISTINCT c.provider_ccn) AS hospitals,
    count(*) AS charge_rows,
    round((sum(avg_submitted_charge) * 1000)::HUGEINT
        // nullif(count(avg_submitted_charge), 0) * 0.001, 2)::DECIMAL(12, 2) AS avg_charge,
    round((sum(avg_medicare_payment) * 1000)::HUGEINT
        // nullif(count(avg_medicare_payment), 0) * 0.001, 2)::DECIMAL(12, 2) AS avg_medicare_payment
FROM clean_charges c ASOF LEFT JOIN hospital_snapshots h ON c.provider_ccn = h.provider_ccn AND c.run_date >= h.run_date
GROUP BY ALL
