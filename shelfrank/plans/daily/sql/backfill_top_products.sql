-- The view ranking of every run date, each counted afresh.
WITH counted_views AS (
    SELECT * FROM product_views
    WHERE advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
      AND product_id IS NOT NULL AND date <= DATE '2024-12-20'
),
run_dates AS (
    SELECT unnest(generate_series(DATE '2024-11-29', DATE '2024-12-20', INTERVAL 1 DAY))::DATE AS run_date
),
dated_view_lists AS (
    SELECT advertiser_id, product_id, count(*) AS views, run_date
    FROM counted_views JOIN run_dates ON date <= run_date
    GROUP BY advertiser_id, product_id, run_date
    QUALIFY row_number() OVER (PARTITION BY advertiser_id, run_date ORDER BY views DESC, product_id) <= 20
)
SELECT advertiser_id, product_id, views, run_date AS date FROM dated_view_lists
