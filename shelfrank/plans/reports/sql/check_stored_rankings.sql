-- The stored lists that are too long, repeat a product or hold a count that fell.
WITH entries AS (
    SELECT 'TopProducts' AS model, advertiser_id, product_id, date,
           count(*) AS copies, count(DISTINCT views) AS variants, max(views) AS volume
    FROM top_products GROUP BY ALL
    UNION ALL
    SELECT 'TopCTR', advertiser_id, product_id, date,
           count(*), count(DISTINCT (clicks, impressions, ctr)), max(impressions)
    FROM top_ctr_products GROUP BY ALL
),
compared AS (
    SELECT *, lag(volume) OVER (PARTITION BY model, advertiser_id, product_id ORDER BY date) AS earlier_volume
    FROM entries
)
SELECT model, advertiser_id, date, sum(copies)::BIGINT AS row_count, count(*) AS products,
       count(*) FILTER (variants > 1) AS conflicting, count(*) FILTER (volume < earlier_volume) AS shrunk
FROM compared GROUP BY model, advertiser_id, date
HAVING products > 20 OR row_count > products OR shrunk > 0
