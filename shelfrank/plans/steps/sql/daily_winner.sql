-- The best row of every stored list.
SELECT * FROM top_products
QUALIFY row_number() OVER (PARTITION BY advertiser_id, date ORDER BY views DESC, product_id) = 1
ORDER BY advertiser_id, date DESC
