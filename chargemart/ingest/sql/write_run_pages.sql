-- The pages into which each sorted raw run is cut.
SELECT
    dataset, run_date,
    printf('page_%04d.json', (row_no - 1) // page_size) AS file_name,
    count(*) AS record_count,
    first(provider ORDER BY row_no) AS first_provider,
    last(provider ORDER BY row_no) AS last_provider
FROM (
    SELECT
        'inpatient' AS dataset, 5000 AS page_size, _run_date AS run_date, rndrng_prvdr_ccn AS provider,
        row_number() OVER (
            PARTITION BY _run_date
            ORDER BY
                rndrng_prvdr_ccn NULLS FIRST, rndrng_prvdr_org_name NULLS FIRST,
                rndrng_prvdr_city NULLS FIRST, rndrng_prvdr_st NULLS FIRST,
                rndrng_prvdr_state_abrvtn NULLS FIRST, rndrng_prvdr_state_fips NULLS FIRST,
                rndrng_prvdr_zip5 NULLS FIRST, rndrng_prvdr_ruca NULLS FIRST,
                rndrng_prvdr_ruca_desc NULLS FIRST, drg_cd NULLS FIRST, drg_desc NULLS FIRST,
                tot_dschrgs NULLS FIRST, avg_submtd_cvrd_chrg NULLS FIRST,
                avg_tot_pymt_amt NULLS FIRST, avg_mdcr_pymt_amt NULLS FIRST
        ) AS row_no
    FROM raw_inpatient_charges
    UNION ALL
    SELECT
        'hospital_info' AS dataset, 500 AS page_size, _run_date AS run_date, facility_id AS provider,
        row_number() OVER (
            PARTITION BY _run_date
            ORDER BY
                facility_id NULLS FIRST, facility_name NULLS FIRST, address NULLS FIRST,
                citytown NULLS FIRST, state NULLS FIRST, zip_code NULLS FIRST,
                countyparish NULLS FIRST, telephone_number NULLS FIRST, hospital_type NULLS FIRST,
                hospital_ownership NULLS FIRST, emergency_services NULLS FIRST,
                hospital_overall_rating NULLS FIRST, hospital_overall_rating_footnote NULLS FIRST
        ) AS row_no
    FROM raw_hospital_info
)
GROUP BY ALL
