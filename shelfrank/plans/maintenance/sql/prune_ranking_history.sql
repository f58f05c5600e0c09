-- How many rows lie inside and before each advertiser's last week.
WITH histories AS (
    SELECT 'TopProducts' AS model, advertiser_id, product_id, views::DOUBLE AS score, date FROM top_products
    UNION ALL
    SELECT 'TopCTR', advertiser_id, product_id, ctr, date FROM top_ctr_products
),
marked AS (
    SELECT *, max(date) OVER (PARTITION BY model, advertiser_id) - 6 AS keep_from FROM histories
)
SELECT model, advertiser_id, keep_from,
       count(*) FILTER (date >= keep_from) AS kept_rows, count(*) FILTER (date < keep_from) AS archived_rows
FROM marked GROUP BY ALL
