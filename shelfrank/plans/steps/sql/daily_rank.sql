-- Every stored row with its place in its list.
SELECT *, row_number() OVER (PARTITION BY advertiser_id, date ORDER BY views DESC, product_id)::INTEGER AS rank
FROM top_products
