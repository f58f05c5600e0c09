-- The clicks and impressions.
SELECT * FROM ads_views WHERE type IN ('click', 'impression')
