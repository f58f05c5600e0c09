-- Every log row under the first outcome that applies to it.
WITH logs AS (
    SELECT 'ads_views' AS dataset, * FROM ads_views
    UNION ALL BY NAME
    SELECT 'product_views' AS dataset, * FROM product_views
)
SELECT dataset,
       CASE WHEN advertiser_id IS NULL THEN 'null_advertiser'
            WHEN (advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)) IS NOT TRUE THEN 'inactive_advertiser'
            WHEN date IS NULL THEN 'null_date'
            WHEN date > DATE '2024-12-20' THEN 'after_run_date'
            WHEN product_id IS NULL THEN 'null_product'
            WHEN dataset = 'ads_views' AND (type IN ('click', 'impression')) IS NOT TRUE THEN 'other_type'
            ELSE 'counted' END AS outcome,
       count(*) AS row_count, count(DISTINCT advertiser_id) AS advertisers
FROM logs GROUP BY 1, 2
