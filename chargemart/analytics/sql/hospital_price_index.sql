-- Each hospital's charges and payments over those of the same cases at national prices.
-- uses: nationally_priced_cases
SELECT
    provider_ccn,
    count(*) AS drgs,
    sum(total_discharges)::BIGINT AS total_discharges,
    sum(charged) AS billed,
    sum(charged) / sum(national_charge * total_discharges) AS charge_index,
    sum(paid) / sum(national_payment * total_discharges) AS medicare_index
FROM nationally_priced_cases
GROUP BY provider_ccn
