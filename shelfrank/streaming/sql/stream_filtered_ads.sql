-- The dated ad events of active advertisers.
SELECT * FROM ads_views
WHERE advertiser_id IN (SELECT advertiser_id FROM advertiser_ids) AND date IS NOT NULL
