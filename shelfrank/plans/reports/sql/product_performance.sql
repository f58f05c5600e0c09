-- All three counts and the rate of every product.
WITH both_logs AS (
    SELECT advertiser_id, product_id, 'view' AS type, date, received_at FROM product_views
    UNION ALL
    SELECT advertiser_id, product_id, type, date, received_at FROM ads_views WHERE type IN ('click', 'impression')
),
totals AS (
    SELECT advertiser_id, product_id, count(*) FILTER (type = 'view') AS views,
           count(*) FILTER (type = 'impression') AS impressions, count(*) FILTER (type = 'click') AS clicks
    FROM both_logs
    WHERE advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
      AND product_id IS NOT NULL AND date <= DATE '2024-12-20'
    GROUP BY ALL
)
SELECT *, clicks / nullif(impressions, 0) AS ctr,
       CASE WHEN impressions = 0 AND clicks = 0 THEN 'not_advertised'
            WHEN impressions = 0 THEN 'no_impressions'
            WHEN clicks = 0 THEN 'no_clicks'
            ELSE 'eligible' END AS ctr_status
FROM totals
