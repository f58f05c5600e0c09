-- The span, lag and gaps of each advertiser's published dates.
WITH histories AS (
    SELECT 'TopProducts' AS model, advertiser_id, product_id, views::DOUBLE AS score, date FROM top_products
    UNION ALL
    SELECT 'TopCTR', advertiser_id, product_id, ctr, date FROM top_ctr_products
),
published AS (
    SELECT *, date - lag(date) OVER (PARTITION BY model, advertiser_id ORDER BY date) - 1 AS gap
    FROM (SELECT DISTINCT model, advertiser_id, date FROM histories)
),
newest AS (
    SELECT model, max(date) AS table_date FROM histories GROUP BY model
)
SELECT model, advertiser_id, min(date) AS first_date, max(date) AS latest_date,
       (table_date - max(date))::INTEGER AS days_behind,
       (max(date) - min(date) + 1 - count(*))::INTEGER AS missing_days,
       coalesce(max(gap), 0)::INTEGER AS longest_gap
FROM published JOIN newest USING (model) GROUP BY model, advertiser_id, table_date
