-- The unlisted provider ids that are listed once trimmed and padded to six digits.
-- uses: stage_charges, stage_hospitals
SELECT
    charges.provider_ccn, listed.provider_ccn AS listed_ccn, hospital_name,
    count(*) AS charge_rows,
    coalesce(sum(total_discharges), 0)::BIGINT AS total_discharges
FROM (
    SELECT *, trim(provider_ccn, ' ') AS trimmed FROM stage_charges ANTI JOIN stage_hospitals USING (provider_ccn)
) charges
JOIN stage_hospitals listed ON listed.provider_ccn = repeat('0', greatest(6 - length(trimmed), 0)) || trimmed
GROUP BY ALL
