-- The stored history, plus the day's rows whose key it lacks.
WITH counted_ads AS (
    SELECT * FROM ads_views
    WHERE advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
      AND product_id IS NOT NULL AND date <= DATE '2024-12-20' AND type IN ('click', 'impression')
),
ad_totals AS (
    SELECT advertiser_id, product_id,
           count(*) FILTER (type = 'click') AS clicks, count(*) FILTER (type = 'impression') AS impressions
    FROM counted_ads GROUP BY ALL
),
rates AS (
    SELECT *, clicks / impressions AS ctr FROM ad_totals WHERE clicks > 0 AND impressions > 0
),
ctr_lists AS (
    SELECT *, row_number() OVER (PARTITION BY advertiser_id ORDER BY ctr DESC, product_id)::INTEGER AS rank
    FROM rates QUALIFY rank <= 20
),
offered AS (
    SELECT advertiser_id, product_id, clicks, impressions, ctr, DATE '2024-12-20' AS date FROM ctr_lists
)
SELECT * FROM top_ctr_products
UNION ALL
SELECT * FROM offered ANTI JOIN top_ctr_products USING (advertiser_id, product_id, date)
