-- The rows of each advertiser's last seven days.
SELECT * FROM top_products AS stored
WHERE date >= (SELECT max(date) FROM top_products WHERE advertiser_id = stored.advertiser_id) - 6
