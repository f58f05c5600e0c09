-- How each advertiser's views spread over its products.
WITH counted_views AS (
    SELECT * FROM product_views
    WHERE advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
      AND product_id IS NOT NULL AND date <= DATE '2024-12-20'
),
view_totals AS (
    SELECT advertiser_id, product_id, count(*) AS views FROM counted_views GROUP BY ALL
),
ordered AS (
    SELECT *, row_number() OVER best_first AS place, sum(views) OVER best_first AS reached,
           sum(views) OVER (PARTITION BY advertiser_id) AS total
    FROM view_totals WINDOW best_first AS (PARTITION BY advertiser_id ORDER BY views DESC, product_id)
)
SELECT advertiser_id, count(*) AS products, sum(views)::BIGINT AS total_views, median(views)::DOUBLE AS median_views,
       sum(views) FILTER (place <= 20) / sum(views) AS top20_share,
       min(place) FILTER (5 * reached >= 4 * total) AS products_for_80
FROM ordered GROUP BY advertiser_id
