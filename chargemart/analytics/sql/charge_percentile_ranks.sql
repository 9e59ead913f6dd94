-- The rank of each current charge within its DRG, nationally and in its state.
-- uses: latest_charges
SELECT
    provider_ccn, drg_code, state, avg_submitted_charge,
    rank() OVER nation AS national_rank,
    percent_rank() OVER nation AS national_percentile,
    CASE WHEN state IS NOT NULL THEN rank() OVER (PARTITION BY drg_code, state ORDER BY charge) END AS state_rank
FROM latest_charges
WINDOW nation AS (PARTITION BY drg_code ORDER BY charge)
