-- The clicks of each product.
WITH counted_ads AS (
    SELECT * FROM ads_views
    WHERE advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
      AND product_id IS NOT NULL AND date <= DATE '2024-12-20' AND type IN ('click', 'impression')
)
SELECT advertiser_id, product_id, count(*) AS clicks FROM counted_ads WHERE type = 'click' GROUP BY ALL
