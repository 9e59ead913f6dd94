-- The staged hospitals with their tiers.
-- uses: stage_hospitals
SELECT *, coalesce(['Low', 'Average', 'High'][sign(overall_rating - 3::BIGINT) + 2], 'Not Rated') AS rating_tier
FROM stage_hospitals
