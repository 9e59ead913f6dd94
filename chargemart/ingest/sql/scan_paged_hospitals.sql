-- The hospital records of complete scans.
-- uses: scanned_records
SELECT
    run_date, source_id, page_no, record_no,
    fields['facility_id'] AS facility_id,
    fields['facility_name'] AS facility_name,
    fields['address'] AS address,
    fields['citytown'] AS citytown,
    fields['state'] AS state,
    fields['zip_code'] AS zip_code,
    fields['countyparish'] AS countyparish,
    fields['telephone_number'] AS telephone_number,
    fields['hospital_type'] AS hospital_type,
    fields['hospital_ownership'] AS hospital_ownership,
    fields['emergency_services'] AS emergency_services,
    fields['hospital_overall_rating'] AS hospital_overall_rating,
    fields['hospital_overall_rating_footnote'] AS hospital_overall_rating_footnote
FROM scanned_records
WHERE dataset = 'hospital_info'
