-- Each city's sum of squared hospital shares, and its charges over those of the same cases at national prices.
-- uses: nationally_priced_cases
SELECT
    state, town AS city,
    count(*) AS hospitals,
    sum(discharges)::BIGINT AS total_discharges,
    sum(discharges * discharges) / sum(discharges) / sum(discharges) AS concentration,
    sum(billed) / sum(expected) AS charge_index
FROM (
    SELECT
        state, translate(trim(city, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS town,
        sum(total_discharges) AS discharges, sum(charged) AS billed, sum(national_charge * total_discharges) AS expected
    FROM nationally_priced_cases
    GROUP BY state, town, provider_ccn
)
WHERE state IS NOT NULL AND town <> ''
GROUP BY state, town
