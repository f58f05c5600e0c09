-- The runs of at least ten clicks that are at most 60 seconds apart.
WITH moments AS (
    SELECT advertiser_id, product_id, received_at, count(*) AS clicks FROM ads_views
    WHERE type = 'click' AND advertiser_id IS NOT NULL AND product_id IS NOT NULL AND received_at IS NOT NULL
    GROUP BY ALL
),
marked AS (
    SELECT *, (received_at <= lag(received_at) OVER in_time + INTERVAL 60 SECONDS) IS NOT TRUE AS starts_run
    FROM moments WINDOW in_time AS (PARTITION BY advertiser_id, product_id ORDER BY received_at)
),
grouped AS (
    SELECT *, max(received_at) FILTER (starts_run) OVER in_time AS first_at
    FROM marked WINDOW in_time AS (PARTITION BY advertiser_id, product_id ORDER BY received_at)
)
SELECT advertiser_id, product_id, first_at, max(received_at) AS last_at, sum(clicks)::BIGINT AS clicks
FROM grouped GROUP BY advertiser_id, product_id, first_at HAVING sum(clicks) >= 10
