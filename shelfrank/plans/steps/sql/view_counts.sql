-- The views of each product.
WITH counted_views AS (
    SELECT * FROM product_views
    WHERE advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
      AND product_id IS NOT NULL AND date <= DATE '2024-12-20'
)
SELECT advertiser_id, product_id, count(*) AS views FROM counted_views GROUP BY ALL
