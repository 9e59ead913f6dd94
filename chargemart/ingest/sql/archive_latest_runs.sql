-- The JSON files of each dataset's latest landed run.
SELECT
    format('raw/{}/{}/{}/{}', dataset, run_date, source_id, file_name) AS object_key,
    dataset, run_date,
    strlen(file_text) AS byte_count,
    sha256(file_text) AS content_sha256
FROM landed_files
QUALIFY run_date = max(run_date) OVER (PARTITION BY dataset) AND file_name GLOB '*.json'
