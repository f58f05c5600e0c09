-- The statistics response.
SELECT '{"advertiser_count":' || count(DISTINCT advertiser_id) || '}' AS document FROM top_ctr_products
