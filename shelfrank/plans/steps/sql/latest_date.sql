-- Each advertiser's latest date and the first day of its last week.
SELECT advertiser_id, max(date) AS latest_date, max(date) - 6 AS window_start FROM top_products GROUP BY advertiser_id
