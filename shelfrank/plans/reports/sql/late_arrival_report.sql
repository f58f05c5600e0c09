-- The rows of each event day that arrived after its run had started.
WITH logs AS (
    SELECT 'ads_views' AS dataset, * FROM ads_views
    UNION ALL BY NAME
    SELECT 'product_views' AS dataset, * FROM product_views
),
marked AS (
    SELECT *, received_at > (date + 1) + TIME '23:00:00' AS is_late FROM logs WHERE date IS NOT NULL
)
SELECT dataset, date, count(*) AS row_count, count(*) FILTER (is_late) AS late_rows,
       count(*) FILTER (received_at IS NULL) AS unknown_rows,
       count(DISTINCT advertiser_id) FILTER (is_late) AS late_advertisers,
       max(received_at::DATE - date)::INTEGER AS max_lag_days
FROM marked GROUP BY dataset, date
