-- Each distinct response with the shape of its body and its records.
SELECT
    * EXCLUDE (document, items),
    CASE
        WHEN json_type(document) = 'OBJECT' AND coalesce(json_type(items), 'NULL') = 'NULL' THEN 'no_results'
        WHEN json_type(items) IS DISTINCT FROM 'ARRAY' THEN 'invalid'
        WHEN NOT list_has_all(['OBJECT'], json_type(items, '$[*]')) THEN 'invalid'
        WHEN json_type(document) = 'OBJECT' THEN 'wrapped'
        ELSE 'array'
    END AS shape,
    CASE WHEN shape = 'no_results' THEN [] WHEN shape <> 'invalid' THEN json_extract(items, '$[*]') END AS records
FROM (
    SELECT DISTINCT
        *,
        CASE WHEN json_valid(body) THEN body END AS document,
        CASE WHEN json_type(document) = 'OBJECT' THEN (document -> 'results')::VARCHAR ELSE document END AS items
    FROM api_responses
)
