-- The rows of each advertiser's own latest date, numbered best first.
SELECT advertiser_id, row_number() OVER (PARTITION BY advertiser_id ORDER BY ctr DESC, product_id)::INTEGER AS rank,
       product_id, ctr, date
FROM top_ctr_products AS stored
WHERE date = (SELECT max(date) FROM top_ctr_products WHERE advertiser_id = stored.advertiser_id)
