-- The smallest advertiser that each can reach through shared products, by brute force.
WITH RECURSIVE counted_views AS (
    SELECT * FROM product_views
    WHERE advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
      AND product_id IS NOT NULL AND date <= DATE '2024-12-20'
),
catalogs AS (
    SELECT DISTINCT advertiser_id, product_id FROM counted_views
),
links AS (
    SELECT DISTINCT a.advertiser_id AS source, b.advertiser_id AS target
    FROM catalogs AS a JOIN catalogs AS b USING (product_id)
),
reach(advertiser_id, origin) AS (
    SELECT advertiser_id, advertiser_id FROM catalogs
    UNION
    SELECT target, origin FROM reach JOIN links ON source = advertiser_id WHERE origin < target
)
SELECT advertiser_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT advertiser_id, min(origin) AS group_id FROM reach GROUP BY advertiser_id)
