-- The rows of each advertiser's own latest date, numbered best first.
SELECT advertiser_id, row_number() OVER (PARTITION BY advertiser_id ORDER BY views DESC, product_id)::INTEGER AS rank,
       product_id, views, date
FROM top_products AS stored
WHERE date = (SELECT max(date) FROM top_products WHERE advertiser_id = stored.advertiser_id)
