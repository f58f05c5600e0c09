-- For every run date, the 20 products with most views in the week to that date.
WITH counted_views AS (
    SELECT * FROM product_views
    WHERE advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
      AND product_id IS NOT NULL AND date <= DATE '2024-12-20'
),
run_dates AS (
    SELECT unnest(generate_series(DATE '2024-11-29', DATE '2024-12-20', INTERVAL 1 DAY))::DATE AS run_date
)
SELECT advertiser_id, product_id, count(*) AS views,
       row_number() OVER (PARTITION BY advertiser_id, run_date ORDER BY views DESC, product_id)::INTEGER AS rank,
       run_date AS date
FROM counted_views JOIN run_dates ON counted_views.date BETWEEN run_date - 6 AND run_date
GROUP BY advertiser_id, product_id, run_date
QUALIFY rank <= 20
