-- Days with at least ten clicks, and more than in the seven days before.
WITH daily AS (
    SELECT advertiser_id, product_id, date,
           count(*) FILTER (type = 'click') AS clicks, count(*) FILTER (type = 'impression') AS impressions
    FROM ads_views
    WHERE advertiser_id IN (SELECT advertiser_id FROM advertiser_ids) AND product_id IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT *, (SELECT coalesce(sum(clicks), 0)::BIGINT FROM daily
               WHERE advertiser_id = today.advertiser_id AND product_id = today.product_id
                 AND date BETWEEN today.date - 7 AND today.date - 1) AS prior_clicks
    FROM daily AS today WHERE clicks >= 10
)
SELECT * FROM compared WHERE clicks > prior_clicks
