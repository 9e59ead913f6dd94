-- The readable hospital rows, renamed in order and typed, and numbered by precedence within each facility and run.
SELECT
    * EXCLUDE (rating_text, footnote_text, _source_file, _run_date, _loaded_at),
    row_number() OVER (
        PARTITION BY provider_ccn, run_date
        ORDER BY _source_file, hospital_name NULLS FIRST, street_address NULLS FIRST, city NULLS FIRST,
            state NULLS FIRST, zip NULLS FIRST, county NULLS FIRST, phone NULLS FIRST, hospital_type NULLS FIRST,
            ownership NULLS FIRST, emergency_services NULLS FIRST, overall_rating NULLS FIRST,
            rating_footnote NULLS FIRST
    ) AS precedence
FROM (
    SELECT
        *,
        try_cast(regexp_extract(rating_text, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS INTEGER) AS overall_rating,
        CASE WHEN footnote_text <> 'Not Available' THEN footnote_text END AS rating_footnote,
        CAST(_run_date AS DATE) AS run_date
    FROM raw_hospital_info AS raw(
        provider_ccn, hospital_name, street_address, city, state, zip, county, phone, hospital_type, ownership,
        emergency_services, rating_text, footnote_text
    )
)
WHERE overall_rating IS NOT NULL OR rating_text IS NULL OR rating_text = 'Not Available'
