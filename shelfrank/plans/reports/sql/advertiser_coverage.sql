-- Where each advertiser occurs.
WITH known AS (
    SELECT advertiser_id FROM advertiser_ids
    UNION SELECT advertiser_id FROM ads_views
    UNION SELECT advertiser_id FROM product_views
    UNION SELECT advertiser_id FROM top_products
    UNION SELECT advertiser_id FROM top_ctr_products
)
SELECT advertiser_id,
       (SELECT count(*) FROM advertiser_ids WHERE advertiser_id = known.advertiser_id) AS list_entries,
       EXISTS (FROM advertiser_ids WHERE advertiser_id = known.advertiser_id) AS is_active,
       (SELECT count(*) FROM ads_views WHERE advertiser_id = known.advertiser_id) AS ad_rows,
       (SELECT count(*) FROM product_views WHERE advertiser_id = known.advertiser_id) AS view_rows,
       EXISTS (FROM top_products WHERE advertiser_id = known.advertiser_id) AS has_top_products,
       EXISTS (FROM top_ctr_products WHERE advertiser_id = known.advertiser_id) AS has_top_ctr
FROM known WHERE advertiser_id IS NOT NULL
