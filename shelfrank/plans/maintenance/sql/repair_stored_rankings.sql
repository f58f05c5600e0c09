-- One row per key, and at most 20 per list.
WITH best_copies AS (
    SELECT * FROM top_ctr_products
    QUALIFY row_number() OVER (
        PARTITION BY advertiser_id, product_id, date ORDER BY impressions DESC, clicks DESC, ctr DESC) = 1
)
SELECT * FROM best_copies
QUALIFY row_number() OVER (PARTITION BY advertiser_id, date ORDER BY ctr DESC, product_id) <= 20
