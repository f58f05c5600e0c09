-- Each active advertiser's 20 best products by click-through rate, as a join of two counts.
WITH counted_ads AS (
    SELECT * FROM ads_views
    WHERE advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
      AND product_id IS NOT NULL AND date <= DATE '2024-12-20' AND type IN ('click', 'impression')
),
clicked AS (
    SELECT advertiser_id, product_id, count(*) AS clicks FROM counted_ads WHERE type = 'click' GROUP BY ALL
),
shown AS (
    SELECT advertiser_id, product_id, count(*) AS impressions FROM counted_ads WHERE type = 'impression' GROUP BY ALL
)
SELECT advertiser_id, product_id, clicks, impressions, clicks / impressions AS ctr, DATE '2024-12-20' AS date
FROM clicked JOIN shown USING (advertiser_id, product_id)
QUALIFY row_number() OVER (PARTITION BY advertiser_id ORDER BY ctr DESC, product_id) <= 20
