-- The share of the next day's views or clicks that went to each stored list.
WITH histories AS (
    SELECT 'TopProducts' AS model, advertiser_id, product_id, views::DOUBLE AS score, date FROM top_products
    UNION ALL
    SELECT 'TopCTR', advertiser_id, product_id, ctr, date FROM top_ctr_products
),
lists AS (
    SELECT model, advertiser_id, date, list(product_id) AS products FROM histories GROUP BY ALL
),
outcomes AS (
    SELECT 'TopProducts' AS model, advertiser_id, product_id, date - 1 AS date FROM product_views
    UNION ALL
    SELECT 'TopCTR', advertiser_id, product_id, date - 1 FROM ads_views WHERE type = 'click'
)
SELECT model, advertiser_id, date, count(product_id) AS next_day_events,
       count(*) FILTER (list_contains(products, product_id)) AS hits, hits / nullif(next_day_events, 0) AS hit_rate
FROM lists LEFT JOIN outcomes USING (model, advertiser_id, date)
GROUP BY model, advertiser_id, date
