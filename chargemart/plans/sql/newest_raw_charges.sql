-- The raw charges of the greatest run.
SELECT * FROM raw_inpatient_charges WHERE _run_date = (SELECT max(_run_date) FROM raw_inpatient_charges)
