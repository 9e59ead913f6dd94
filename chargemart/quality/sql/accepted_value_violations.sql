-- The ratings and tiers that are not allowed.
-- uses: stage_hospitals, dim_hospital
SELECT *, count(*) AS occurrences
FROM (
    SELECT 'stage_hospitals', 'overall_rating', overall_rating::VARCHAR
    FROM stage_hospitals
    WHERE overall_rating NOT BETWEEN 1 AND 5
    UNION ALL
    SELECT 'dim_hospital', 'rating_tier', rating_tier
    FROM dim_hospital
    WHERE rating_tier NOT IN ('High', 'Average', 'Low', 'Not Rated')
) tested(table_name, column_name, bad_value)
GROUP BY ALL
