-- All view counts, numbered in export order.
WITH counted_views AS (
    SELECT * FROM product_views
    WHERE advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
      AND product_id IS NOT NULL AND date <= DATE '2024-12-20'
      AND advertiser_id <> '' AND product_id <> ''
),
view_totals AS (
    SELECT advertiser_id, product_id, count(*) AS views FROM counted_views GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY advertiser_id, views DESC, product_id) AS line_no, * FROM view_totals
