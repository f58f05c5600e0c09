-- The log rows of active advertisers up to the run date.
SELECT * FROM ads_views
WHERE advertiser_id IN (SELECT advertiser_id FROM advertiser_ids) AND date <= DATE '2024-12-20'
