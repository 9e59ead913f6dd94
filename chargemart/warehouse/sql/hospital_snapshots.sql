-- One row per identified facility and run, with its rating tier.
-- uses: readable_hospitals
SELECT
    * EXCLUDE (precedence),
    coalesce(['Low', 'Average', 'High'][sign(overall_rating - 3::BIGINT) + 2], 'Not Rated') AS tier
FROM readable_hospitals
WHERE precedence = 1 AND provider_ccn IS NOT NULL
