-- Each day's punctual counts and late rows, once both logs have arrived.
WITH both_logs AS (
    SELECT advertiser_id, product_id, 'view' AS type, date, received_at FROM product_views
    UNION ALL
    SELECT advertiser_id, product_id, type, date, received_at FROM ads_views WHERE type IN ('click', 'impression')
),
marked AS (
    SELECT *, (received_at <= (date + 1) + TIME '23:00:00') IS TRUE AS on_time FROM both_logs
    WHERE advertiser_id IN (SELECT advertiser_id FROM advertiser_ids) AND date IS NOT NULL
)
SELECT advertiser_id, date, count(*) FILTER (on_time AND type = 'view') AS views,
       count(*) FILTER (on_time AND type = 'impression') AS impressions,
       count(*) FILTER (on_time AND type = 'click') AS clicks, count(*) FILTER (NOT on_time) AS late_rows
FROM marked GROUP BY ALL
