-- The distinct responses per dataset and five minutes.
SELECT
    dataset,
    time_bucket(INTERVAL 5 MINUTE, make_timestamp(epoch_us(received_at))) AS window_start,
    count(*) AS responses,
    count(*) FILTER (http_status = 200) AS succeeded,
    count(*) FILTER (coalesce(http_status IN (429, 500, 502, 503, 504), true)) AS retryable,
    responses - succeeded - retryable AS refused,
    count(*) FILTER (attempt > 1) AS retries,
    coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM (SELECT DISTINCT ON (response_id) * FROM api_responses)
GROUP BY 1, 2
