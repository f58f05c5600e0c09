-- Per former advertiser and table: its rows, and the rows of everyone else.
WITH former AS (
    (SELECT advertiser_id FROM top_products UNION SELECT advertiser_id FROM top_ctr_products)
    EXCEPT SELECT advertiser_id FROM advertiser_ids
),
datasets AS (
    SELECT unnest(['ads_views', 'product_views', 'top_products', 'top_ctr_products', 'api_requests']) AS dataset
),
all_rows AS (
    SELECT 'ads_views' AS dataset, advertiser_id, date FROM ads_views
    UNION ALL SELECT 'product_views', advertiser_id, date FROM product_views
    UNION ALL SELECT 'top_products', advertiser_id, date FROM top_products
    UNION ALL SELECT 'top_ctr_products', advertiser_id, date FROM top_ctr_products
    UNION ALL SELECT 'api_requests', advertiser_id, requested_at::DATE FROM api_requests
),
remaining AS (
    SELECT dataset, count(*) AS rows_left FROM all_rows ANTI JOIN former USING (advertiser_id) GROUP BY ALL
)
SELECT advertiser_id, dataset, count(all_rows.dataset) AS erased_rows, min(date) AS first_date,
       max(date) AS last_date, coalesce(rows_left, 0) AS dataset_rows_left
FROM former CROSS JOIN datasets
LEFT JOIN all_rows USING (advertiser_id, dataset)
LEFT JOIN remaining USING (dataset)
GROUP BY ALL
