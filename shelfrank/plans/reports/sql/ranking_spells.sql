-- The unbroken runs of an advertiser's stored dates on which a product was listed.
WITH entries AS (
    SELECT advertiser_id, date, product_id, max(views) AS views FROM top_products GROUP BY ALL
),
numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY advertiser_id ORDER BY date DESC) AS lists_ago FROM entries
),
marked AS (
    SELECT *, lag(lists_ago) OVER over_time IS DISTINCT FROM lists_ago + 1 AS enters
    FROM numbered WINDOW over_time AS (PARTITION BY advertiser_id, product_id ORDER BY date)
),
grouped AS (
    SELECT *, max(date) FILTER (enters) OVER (PARTITION BY advertiser_id, product_id ORDER BY date) AS first_date
    FROM marked
)
SELECT advertiser_id, product_id, first_date, max(date) AS last_date, count(*)::INTEGER AS dates_listed,
       max(views) AS peak_views, min(lists_ago) = 1 AS is_current
FROM grouped GROUP BY advertiser_id, product_id, first_date
