-- Every active advertiser's counts on every day, and its rate over the week to that day.
WITH both_logs AS (
    SELECT advertiser_id, product_id, 'view' AS type, date, received_at FROM product_views
    UNION ALL
    SELECT advertiser_id, product_id, type, date, received_at FROM ads_views WHERE type IN ('click', 'impression')
),
calendar AS (
    SELECT advertiser_id, unnest(generate_series(DATE '2024-11-29', DATE '2024-12-20', INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT advertiser_id FROM advertiser_ids WHERE advertiser_id IS NOT NULL)
)
SELECT calendar.advertiser_id, day AS date,
       count(*) FILTER (type = 'view' AND both_logs.date = day) AS views,
       count(*) FILTER (type = 'impression' AND both_logs.date = day) AS impressions,
       count(*) FILTER (type = 'click' AND both_logs.date = day) AS clicks,
       count(*) FILTER (type = 'click') / nullif(count(*) FILTER (type = 'impression'), 0) AS ctr_7d
FROM calendar
LEFT JOIN both_logs ON both_logs.advertiser_id = calendar.advertiser_id AND both_logs.date BETWEEN day - 6 AND day
GROUP BY calendar.advertiser_id, day
