-- The next week's clicks that each list captures, and its NDCG.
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
lists AS (
    SELECT 'TopProducts' AS model, advertiser_id, product_id, views::DOUBLE AS score, rank FROM view_lists
    UNION ALL
    SELECT 'TopCTR', advertiser_id, product_id, ctr, rank FROM ctr_lists
),
gains AS (
    SELECT advertiser_id, product_id, count(*) AS gain FROM ads_views
    WHERE type = 'click' AND product_id IS NOT NULL AND date BETWEEN DATE '2024-12-21' AND DATE '2024-12-27'
    GROUP BY ALL
),
ideals AS (
    SELECT advertiser_id, sum(gain / log2(place + 1)) AS ideal
    FROM (SELECT *, row_number() OVER (PARTITION BY advertiser_id ORDER BY gain DESC, product_id) AS place FROM gains)
    WHERE place <= 20 GROUP BY advertiser_id
)
SELECT model, advertiser_id, coalesce(sum(gain), 0)::BIGINT AS captured_clicks,
       coalesce(sum(gain / log2(rank + 1)), 0) / ideal AS ndcg
FROM lists LEFT JOIN gains USING (advertiser_id, product_id) LEFT JOIN ideals USING (advertiser_id)
GROUP BY model, advertiser_id, ideal
