-- The 20 best products by the lower end of the Wilson score interval.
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
capped AS (
    SELECT *, least(clicks, impressions) AS k, impressions AS n, 1.96::DOUBLE AS z
    FROM ad_totals WHERE clicks > 0 AND impressions > 0
)
SELECT advertiser_id, product_id, clicks, impressions,
       (k + z * z / 2 - z * sqrt(k * (n - k) / n + z * z / 4)) / (n + z * z) AS lower_bound,
       row_number() OVER (PARTITION BY advertiser_id ORDER BY lower_bound DESC, product_id)::INTEGER AS rank
FROM capped QUALIFY rank <= 20
