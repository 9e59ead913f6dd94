-- Pearson's correlation of stars and charge, and of their mid-ranks, per DRG.
-- uses: current_prices
SELECT
    drg_code,
    count(*) AS hospitals,
    CASE WHEN min(stars) < max(stars) AND min(charge) < max(charge) THEN round(corr(stars, charge), 6) + 0 END
        AS linear_correlation,
    CASE WHEN min(stars) < max(stars) AND min(charge) < max(charge) THEN round(corr(star_rank, charge_rank), 6) + 0 END
        AS rank_correlation
FROM (
    SELECT
        drg_code, overall_rating AS stars, avg_submitted_charge AS charge,
        (rank() OVER by_stars + count(*) OVER by_stars) / 2 AS star_rank,
        (rank() OVER by_charge + count(*) OVER by_charge) / 2 AS charge_rank
    FROM current_prices
    WHERE overall_rating BETWEEN 1 AND 5
    WINDOW by_stars AS (PARTITION BY drg_code ORDER BY overall_rating),
        by_charge AS (PARTITION BY drg_code ORDER BY avg_submitted_charge)
)
GROUP BY drg_code
HAVING hospitals >= 3
