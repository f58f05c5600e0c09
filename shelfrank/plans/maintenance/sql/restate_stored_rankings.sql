-- Where the last week of stored view rankings differs from what the log gives.
WITH counted_views AS (
    SELECT * FROM product_views
    WHERE advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
      AND product_id IS NOT NULL AND date <= DATE '2024-12-20'
),
run_dates AS (
    SELECT unnest(generate_series(DATE '2024-12-14', DATE '2024-12-20', INTERVAL 1 DAY))::DATE AS run_date
),
dated_view_lists AS (
    SELECT advertiser_id, product_id, count(*) AS views, run_date
    FROM counted_views JOIN run_dates ON date <= run_date
    GROUP BY advertiser_id, product_id, run_date
    QUALIFY row_number() OVER (PARTITION BY advertiser_id, run_date ORDER BY views DESC, product_id) <= 20
),
correct AS (
    SELECT advertiser_id, product_id, run_date AS date, views AS new_views FROM dated_view_lists
),
stored AS (
    SELECT advertiser_id, product_id, date, max(views) AS old_views FROM top_products
    WHERE advertiser_id IN (SELECT advertiser_id FROM advertiser_ids) AND date IN (SELECT run_date FROM run_dates)
    GROUP BY ALL
)
SELECT advertiser_id, product_id, date,
       CASE WHEN old_views IS NULL THEN 'insert' WHEN new_views IS NULL THEN 'delete' ELSE 'update' END AS action,
       old_views, new_views
FROM stored FULL JOIN correct USING (advertiser_id, product_id, date)
WHERE old_views IS DISTINCT FROM new_views
