-- The first readable row of each facility's newest run.
-- uses: readable_hospitals
SELECT * EXCLUDE (precedence)
FROM readable_hospitals
WHERE precedence = 1
QUALIFY run_date = max(run_date) OVER (PARTITION BY provider_ccn)
