-- The views of active advertisers.
SELECT * FROM product_views WHERE advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
