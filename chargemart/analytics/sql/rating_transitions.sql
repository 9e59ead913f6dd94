-- Moves between tiers from each facility's previous listing.
-- uses: hospital_snapshots
SELECT run_date, from_tier, tier AS to_tier, count(*) AS hospitals
FROM (SELECT *, lag(tier) OVER (PARTITION BY provider_ccn ORDER BY run_date) AS from_tier FROM hospital_snapshots)
WHERE from_tier IS NOT NULL
GROUP BY ALL
