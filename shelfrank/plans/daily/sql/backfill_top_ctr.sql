-- The click-through ranking of every run date, each counted afresh.
WITH counted_ads AS (
    SELECT * FROM ads_views
    WHERE advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
      AND product_id IS NOT NULL AND date <= DATE '2024-12-20' AND type IN ('click', 'impression')
),
run_dates AS (
    SELECT unnest(generate_series(DATE '2024-11-29', DATE '2024-12-20', INTERVAL 1 DAY))::DATE AS run_date
),
dated_ctr_lists AS (
    SELECT advertiser_id, product_id,
           count(*) FILTER (type = 'click') AS clicks, count(*) FILTER (type = 'impression') AS impressions,
           clicks / impressions AS ctr, run_date
    FROM counted_ads JOIN run_dates ON date <= run_date
    GROUP BY advertiser_id, product_id, run_date
    HAVING clicks > 0 AND impressions > 0
    QUALIFY row_number() OVER (PARTITION BY advertiser_id, run_date ORDER BY ctr DESC, product_id) <= 20
)
SELECT advertiser_id, product_id, clicks, impressions, ctr, run_date AS date FROM dated_ctr_lists
