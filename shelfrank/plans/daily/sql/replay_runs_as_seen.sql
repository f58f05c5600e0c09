-- The view ranking of each successful attempt, from the rows that had arrived at its start.
SELECT attempt_id, advertiser_id, product_id, count(*) AS views, execution_date::DATE AS date
FROM scheduled_runs
JOIN product_views ON received_at <= started_at AND product_views.date <= execution_date::DATE
WHERE state = 'success' AND advertiser_id IN (SELECT advertiser_id FROM advertiser_ids) AND product_id IS NOT NULL
GROUP BY attempt_id, execution_date, advertiser_id, product_id
QUALIFY row_number() OVER (PARTITION BY attempt_id, advertiser_id ORDER BY views DESC, product_id) <= 20
