-- The views up to the run date.
SELECT * FROM product_views WHERE date <= DATE '2024-12-20'
