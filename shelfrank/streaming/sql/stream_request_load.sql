-- The requests in every hour that starts at a quarter of the clock.
WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, requested_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM api_requests
)
SELECT window_start, endpoint, count(*) AS requests, count(DISTINCT advertiser_id) AS advertisers,
       count(*) FILTER (endpoint = 'recommendations' AND (model IN ('TopProducts', 'TopCTR')) IS NOT TRUE)
           AS invalid_models
FROM windowed GROUP BY ALL
