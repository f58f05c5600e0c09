-- Each advertiser's current list after the day's ranking has replaced those that are not newer.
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
served AS (
    SELECT advertiser_id, product_id, max(ctr) AS ctr, date FROM top_ctr_products AS stored
    WHERE date = (SELECT max(date) FROM top_ctr_products WHERE advertiser_id = stored.advertiser_id)
    GROUP BY ALL
),
accepted AS (
    SELECT advertiser_id, product_id, ctr, DATE '2024-12-20' AS date FROM ctr_lists
    WHERE advertiser_id NOT IN (SELECT advertiser_id FROM served WHERE date > DATE '2024-12-20')
)
SELECT * FROM accepted
UNION ALL
SELECT * FROM served WHERE advertiser_id NOT IN (SELECT advertiser_id FROM accepted)
