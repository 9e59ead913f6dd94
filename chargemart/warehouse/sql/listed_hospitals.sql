-- The newest row of each identified facility, with its rating tier.
-- uses: hospital_snapshots
SELECT * FROM hospital_snapshots QUALIFY run_date = max(run_date) OVER (PARTITION BY provider_ccn)
