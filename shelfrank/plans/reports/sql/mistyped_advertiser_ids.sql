-- Unlisted ids that equal a listed one but for case and outer spaces.
WITH logs AS (
    SELECT 'ads_views' AS dataset, * FROM ads_views
    UNION ALL BY NAME
    SELECT 'product_views' AS dataset, * FROM product_views
),
unlisted AS (
    SELECT advertiser_id, count(*) FILTER (dataset = 'ads_views') AS ad_rows,
           count(*) FILTER (dataset = 'product_views') AS view_rows
    FROM logs ANTI JOIN advertiser_ids USING (advertiser_id) GROUP BY advertiser_id
)
SELECT unlisted.advertiser_id, min(listed.advertiser_id) AS listed_as, ad_rows, view_rows
FROM unlisted
JOIN advertiser_ids AS listed ON lower(trim(listed.advertiser_id, ' ')) = lower(trim(unlisted.advertiser_id, ' '))
GROUP BY ALL
