-- What becomes of each run that a manifest announces.
-- uses: landed_runs
SELECT
    dataset, run_date,
    CASE WHEN sound THEN 'loaded' WHEN NOT sound THEN 'rejected' ELSE 'no_files' END AS outcome,
    if(sound, landed_rows, 0) AS stored_rows,
    if(sound, landed_providers, 0) AS providers
FROM (SELECT DISTINCT dataset, run_date FROM run_manifests) NATURAL LEFT JOIN landed_runs
