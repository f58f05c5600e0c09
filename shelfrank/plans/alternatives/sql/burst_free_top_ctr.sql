-- The click-through ranking without runs of ten or more clicks that are at most 60 seconds apart.
WITH counted_ads AS (
    SELECT * FROM ads_views
    WHERE advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
      AND product_id IS NOT NULL AND date <= DATE '2024-12-20' AND type IN ('click', 'impression')
),
ad_totals AS (
    SELECT advertiser_id, product_id,
           count(*) FILTER (type = 'click') AS clicks, count(*) FILTER (type = 'impression') AS impressions
    FROM counted_ads GROUP BY ALL
),
moments AS (
    SELECT advertiser_id, product_id, received_at, count(*) AS clicks FROM counted_ads
    WHERE type = 'click' AND received_at IS NOT NULL GROUP BY ALL
),
marked AS (
    SELECT *, (received_at <= lag(received_at) OVER in_time + INTERVAL 60 SECONDS) IS NOT TRUE AS starts_run
    FROM moments WINDOW in_time AS (PARTITION BY advertiser_id, product_id ORDER BY received_at)
),
grouped AS (
    SELECT *, count(*) FILTER (starts_run) OVER in_time AS run
    FROM marked WINDOW in_time AS (PARTITION BY advertiser_id, product_id ORDER BY received_at)
),
bursts AS (
    SELECT advertiser_id, product_id, sum(clicks)::BIGINT AS in_bursts
    FROM (SELECT * FROM grouped QUALIFY sum(clicks) OVER (PARTITION BY advertiser_id, product_id, run) >= 10)
    GROUP BY ALL
),
human AS (
    SELECT advertiser_id, product_id, clicks - coalesce(in_bursts, 0) AS clicks, impressions,
           coalesce(in_bursts, 0) AS burst_clicks
    FROM ad_totals LEFT JOIN bursts USING (advertiser_id, product_id)
)
SELECT *, clicks / impressions AS ctr,
       row_number() OVER (PARTITION BY advertiser_id ORDER BY ctr DESC, product_id)::INTEGER AS rank
FROM human WHERE clicks > 0 AND impressions > 0 QUALIFY rank <= 20
