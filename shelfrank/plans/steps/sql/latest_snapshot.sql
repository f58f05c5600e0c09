-- The rows of each advertiser's latest date.
SELECT * FROM top_products AS stored
WHERE date = (SELECT max(date) FROM top_products WHERE advertiser_id = stored.advertiser_id)
ORDER BY advertiser_id, views DESC, product_id
