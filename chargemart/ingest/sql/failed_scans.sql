-- The page at which each failed scan stopped.
-- uses: scanned_pages
SELECT DISTINCT ON (page.dataset, page.run_date, page.source_id)
    page.dataset, page.run_date, page.source_id, page.source_url, page_no AS failed_page, http_status,
    CASE WHEN http_status = 200 THEN 'invalid_body' WHEN http_status <> 200 THEN 'refused' ELSE 'no_answer' END
        AS reason
FROM scanned_pages page
LEFT JOIN api_responses response
    ON page.dataset = response.dataset AND page.run_date = response.run_date AND page.source_id = response.source_id
    AND page_no * page.page_size = page_offset AND attempt <= 6 AND http_status NOT IN (429, 500, 502, 503, 504)
WHERE records IS NULL
ORDER BY attempt, response_id
