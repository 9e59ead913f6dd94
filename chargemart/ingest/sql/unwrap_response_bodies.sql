-- The shape and size of each successful response.
-- uses: parsed_responses
SELECT response_id, dataset, shape, len(records) AS record_count FROM parsed_responses WHERE http_status = 200
