-- Ad traffic at four levels.
WITH counted_ads AS (
    SELECT * FROM ads_views
    WHERE advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
      AND product_id IS NOT NULL AND date <= DATE '2024-12-20' AND type IN ('click', 'impression')
),
weekly AS (
    SELECT advertiser_id, date_trunc('week', date)::DATE AS week_start, product_id, type FROM counted_ads
),
levels AS (
    SELECT 'advertiser_week' AS level, * FROM weekly
    UNION ALL SELECT 'advertiser', advertiser_id, NULL, product_id, type FROM weekly
    UNION ALL SELECT 'week', NULL, week_start, product_id, type FROM weekly
    UNION ALL SELECT 'total', NULL, NULL, product_id, type FROM weekly
)
SELECT level, advertiser_id, week_start,
       count(*) FILTER (type = 'impression') AS impressions, count(*) FILTER (type = 'click') AS clicks,
       count(DISTINCT product_id) AS products, clicks / nullif(impressions, 0) AS ctr
FROM levels GROUP BY level, advertiser_id, week_start
