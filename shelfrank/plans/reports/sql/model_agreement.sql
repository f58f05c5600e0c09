-- The overlap of the two models' lists.
WITH by_views AS (
    SELECT advertiser_id, date, list(DISTINCT product_id) AS viewed FROM top_products GROUP BY ALL
),
by_ctr AS (
    SELECT advertiser_id, date, list(DISTINCT product_id) AS clicked FROM top_ctr_products GROUP BY ALL
)
SELECT advertiser_id, date, len(viewed) AS view_products, len(clicked) AS ctr_products,
       len(list_intersect(viewed, clicked)) AS shared_products,
       shared_products / (view_products + ctr_products - shared_products) AS jaccard
FROM by_views JOIN by_ctr USING (advertiser_id, date)
