-- The current prices that have discharges, beside their DRG's national means per discharge.
-- uses: current_prices
SELECT
    *,
    avg_submitted_charge::DECIMAL(20, 2) * total_discharges AS charged,
    avg_medicare_payment::DECIMAL(20, 2) * total_discharges AS paid,
    (sum(charged) OVER drg)::DOUBLE / sum(total_discharges) OVER drg AS national_charge,
    (sum(paid) OVER drg)::DOUBLE / sum(total_discharges) OVER drg AS national_payment
FROM current_prices
WHERE total_discharges > 0
WINDOW drg AS (PARTITION BY drg_code)
