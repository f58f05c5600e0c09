-- The advertisers that each model has ever ranked.
SELECT (SELECT count(DISTINCT advertiser_id) FROM top_ctr_products) AS advertiser_count,
       (SELECT count(DISTINCT advertiser_id) FROM top_products) AS top_products_advertisers,
       (SELECT count(DISTINCT advertiser_id) FROM top_ctr_products) AS top_ctr_advertisers
