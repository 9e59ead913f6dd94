-- Billing and listed providers per state.
-- uses: latest_charges, listed_hospitals
SELECT
    if(billing.provider_ccn IS NULL, listed.state, billing.state) AS state,
    count(*) FILTER (billing.provider_ccn = listed.provider_ccn) AS matched,
    count(*) FILTER (listed.provider_ccn IS NULL) AS charges_only,
    count(*) FILTER (billing.provider_ccn IS NULL) AS info_only,
    coalesce(sum(discharges), 0)::BIGINT AS total_discharges,
    coalesce(sum(discharges) FILTER (overall_rating IS NULL), 0)::BIGINT AS unrated_discharges
FROM (SELECT provider_ccn, min(state) AS state, sum(total_discharges) AS discharges FROM latest_charges GROUP BY ALL)
    billing
FULL JOIN listed_hospitals listed ON billing.provider_ccn = listed.provider_ccn
GROUP BY 1
