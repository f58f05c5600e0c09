-- The click-through list, then the most viewed products that it lacks, cut at 20.
WITH counted_views AS (
    SELECT * FROM product_views
    WHERE advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
      AND product_id IS NOT NULL AND date <= DATE '2024-12-20'
),
view_totals AS (
    SELECT advertiser_id, product_id, count(*) AS views FROM counted_views GROUP BY ALL
),
view_lists AS (
    SELECT *, row_number() OVER (PARTITION BY advertiser_id ORDER BY views DESC, product_id)::INTEGER AS rank
    FROM view_totals QUALIFY rank <= 20
),
counted_ads AS (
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
offers AS (
    SELECT advertiser_id, product_id, 'TopCTR' AS model, rank AS place FROM ctr_lists
    UNION ALL
    SELECT advertiser_id, product_id, 'TopProducts', 20 + rank
    FROM view_lists ANTI JOIN ctr_lists USING (advertiser_id, product_id)
)
SELECT advertiser_id, row_number() OVER (PARTITION BY advertiser_id ORDER BY place)::INTEGER AS rank, product_id, model
FROM offers QUALIFY rank <= 20
