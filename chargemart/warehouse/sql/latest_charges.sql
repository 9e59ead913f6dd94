-- The newest clean run.
-- uses: clean_charges
SELECT *, provider_state AS state, avg_submitted_charge::DECIMAL(20, 2) AS charge
FROM clean_charges
WHERE run_date = (SELECT max(run_date) FROM clean_charges)
