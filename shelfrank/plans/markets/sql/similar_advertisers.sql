-- The pairs of catalogs with a Jaccard similarity of at least 0.3, by brute force.
WITH counted_views AS (
    SELECT * FROM product_views
    WHERE advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
      AND product_id IS NOT NULL AND date <= DATE '2024-12-20'
),
catalogs AS (
    SELECT advertiser_id, product_id, count(*) OVER (PARTITION BY advertiser_id) AS size
    FROM (SELECT DISTINCT advertiser_id, product_id FROM counted_views)
)
SELECT a.advertiser_id AS advertiser_a, b.advertiser_id AS advertiser_b, count(*) AS shared_products,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM catalogs AS a JOIN catalogs AS b ON a.product_id = b.product_id AND a.advertiser_id < b.advertiser_id
GROUP BY a.advertiser_id, b.advertiser_id, a.size, b.size
HAVING 10 * count(*) >= 3 * (a.size + b.size - count(*))
