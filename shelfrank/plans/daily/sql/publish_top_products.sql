-- The stored history, plus the day's rows whose key it lacks.
WITH counted_views AS (
    SELECT * FROM product_views
    WHERE advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
      AND product_id IS NOT NULL AND date <= DATE '2024-12-20'
),
view_totals AS (
    SELECT advertiser_id, product_id, count(*) AS views FROM counted_views GROUP BY ALL
),
view_lists AS (
    SELECT *, row_number() OVER (PARTITION BY advertiser_id ORDER BY views DESC, product_id)::INTEGER AS rank
    FROM view_totals QUALIFY rank <= 20
),
offered AS (
    SELECT advertiser_id, product_id, views, DATE '2024-12-20' AS date FROM view_lists
)
SELECT * FROM top_products
UNION ALL
SELECT * FROM offered ANTI JOIN top_products USING (advertiser_id, product_id, date)
