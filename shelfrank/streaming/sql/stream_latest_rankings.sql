-- Each advertiser's newest list, with one row per product.
SELECT advertiser_id, product_id, max(views) AS views, date FROM top_products AS stored
WHERE date = (SELECT max(date) FROM top_products WHERE advertiser_id = stored.advertiser_id)
GROUP BY ALL
