-- Billed over paid dollars, by owner and setting.
-- uses: current_prices
SELECT
    ownership,
    coalesce(settings.area, 'unknown') AS area,
    count(DISTINCT provider_ccn) AS hospitals,
    sum(total_discharges)::BIGINT AS total_discharges,
    sum(avg_submitted_charge::DECIMAL(20, 2) * total_discharges) AS billed,
    sum(avg_medicare_payment::DECIMAL(20, 2) * total_discharges) AS medicare_paid,
    billed::DOUBLE / nullif(medicare_paid, 0) AS markup
FROM current_prices
LEFT JOIN (
    SELECT n::VARCHAR AS code, ['metro', 'large_town', 'small_town', 'rural'][(n + 2) // 3] AS area
    FROM generate_series(1, 10) codes(n)
) settings ON code = split_part(ruca_code, '.', 1)
GROUP BY 1, 2
