-- The pages that each scan reads, one after the other for as long as they are full. A failed page has null records.
-- uses: parsed_responses
WITH RECURSIVE answers AS (
    SELECT DISTINCT ON (dataset, run_date, source_id, page_offset)
        dataset, run_date, source_id, page_offset // page_size AS page_no,
        CASE WHEN http_status = 200 THEN records END AS records
    FROM parsed_responses
    WHERE attempt <= 6 AND http_status NOT IN (429, 500, 502, 503, 504)
    ORDER BY attempt, response_id
), asked AS (
    SELECT DISTINCT dataset, run_date, source_id, source_url, page_size, 0::BIGINT AS page_no FROM api_responses
    UNION ALL
    SELECT dataset, run_date, source_id, source_url, page_size, page_no + 1
    FROM asked NATURAL JOIN answers
    WHERE len(records) >= page_size
)
SELECT
    *, if(bool_or(records IS NULL) OVER (PARTITION BY dataset, run_date, source_id), 'failed', 'complete') AS status
FROM asked NATURAL LEFT JOIN answers
