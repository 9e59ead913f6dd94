-- Every text in an amount column that is a decimal numeral of at most ten whole digits, with its value in cents.
SELECT text, amount
FROM (
    SELECT
        text,
        CASE WHEN abs(try_cast(numeral AS DOUBLE)) < 0.001 THEN 0.00
            ELSE try_cast(numeral AS DECIMAL(12, 2)) END AS amount
    FROM (
        SELECT
            text,
            regexp_extract(text, '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1) AS numeral
        FROM (
            SELECT DISTINCT unnest([avg_submtd_cvrd_chrg, avg_tot_pymt_amt, avg_mdcr_pymt_amt]) AS text
            FROM raw_inpatient_charges
        )
    )
)
WHERE amount IS NOT NULL
