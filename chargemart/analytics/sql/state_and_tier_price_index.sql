-- Each state's and tier's charge per discharge against national prices.
-- uses: nationally_priced_cases
SELECT
    group_kind, group_value,
    count(DISTINCT provider_ccn) AS hospitals,
    sum(total_discharges)::BIGINT AS total_discharges,
    sum(charged)::DOUBLE / sum(total_discharges) AS weighted_charge,
    sum(national_charge * total_discharges) / sum(total_discharges) AS expected_charge,
    weighted_charge / expected_charge AS charge_index
FROM (
    SELECT 'state' AS group_kind, state AS group_value, * FROM nationally_priced_cases
    UNION ALL
    SELECT 'tier', rating_tier, * FROM nationally_priced_cases
)
GROUP BY group_kind, group_value
