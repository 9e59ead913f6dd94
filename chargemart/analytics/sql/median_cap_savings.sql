-- What each state bills above its lower median per DRG.
-- uses: latest_charges
SELECT
    state,
    count(*) AS charge_rows,
    count(*) FILTER (charge > cap) AS capped_rows,
    sum(charge * total_discharges) AS billed,
    coalesce(sum((charge - cap) * total_discharges) FILTER (charge > cap), 0) AS savings,
    savings::DOUBLE / nullif(billed, 0) AS savings_share
FROM latest_charges
JOIN (SELECT drg_code, state, list_sort(list(charge))[(count(*) + 1) // 2] AS cap FROM latest_charges GROUP BY ALL)
    USING (drg_code, state)
GROUP BY state
