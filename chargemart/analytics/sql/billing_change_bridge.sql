-- The change in each DRG's billed dollars between adjacent runs, and its four causes.
-- uses: snapshot_changes
SELECT
    run_date, drg_code,
    sum(if(change_type = 'changed', repriced - billed_before, 0))::DECIMAL(38, 2) AS price_effect,
    sum(if(change_type = 'changed', billed_now - repriced, 0))::DECIMAL(38, 2) AS volume_effect,
    sum(if(change_type = 'added', billed_now, 0))::DECIMAL(38, 2) AS added_effect,
    sum(if(change_type = 'removed', -billed_before, 0))::DECIMAL(38, 2) AS removed_effect,
    (coalesce(sum(billed_now), 0) - coalesce(sum(billed_before), 0))::DECIMAL(38, 2) AS billed_change
FROM (
    SELECT
        *,
        old_charge::DECIMAL(24, 2) * old_discharges AS billed_before,
        new_charge::DECIMAL(24, 2) * old_discharges AS repriced,
        new_charge::DECIMAL(24, 2) * new_discharges AS billed_now
    FROM snapshot_changes
)
GROUP BY ALL
