-- The winner of each stored date in an advertiser's last seven days.
SELECT advertiser_id, date, product_id, ctr
FROM top_ctr_products AS stored
WHERE date >= (SELECT max(date) FROM top_ctr_products WHERE advertiser_id = stored.advertiser_id) - 6
QUALIFY row_number() OVER (PARTITION BY advertiser_id, date ORDER BY ctr DESC, product_id) = 1
