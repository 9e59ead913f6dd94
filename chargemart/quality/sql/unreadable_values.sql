-- The texts in number columns that cannot be typed.
-- uses: raw_values, readable_amounts
SELECT table_name, column_name, run_date, raw_value, count(*) AS occurrences
FROM raw_values
WHERE raw_value IS NOT NULL AND CASE
    WHEN column_name LIKE 'avg%' THEN raw_value NOT IN (SELECT text FROM readable_amounts)
    WHEN column_name = 'tot_dschrgs' OR column_name = 'hospital_overall_rating' AND raw_value <> 'Not Available'
        THEN try_cast(regexp_extract(raw_value, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS INTEGER) IS NULL
END
GROUP BY ALL
