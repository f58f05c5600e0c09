-- The 20 products that gained most views on the week before.
WITH counted_views AS (
    SELECT * FROM product_views
    WHERE advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
      AND product_id IS NOT NULL AND date <= DATE '2024-12-20'
),
totals AS (
    SELECT advertiser_id, product_id,
           count(*) FILTER (date >= DATE '2024-12-14') AS week_views,
           count(*) FILTER (date BETWEEN DATE '2024-12-07' AND DATE '2024-12-13') AS prior_views,
           week_views - prior_views AS gain,
           row_number() OVER (PARTITION BY advertiser_id ORDER BY count(*) DESC, product_id)::INTEGER AS cumulative_rank
    FROM counted_views GROUP BY advertiser_id, product_id
)
SELECT * FROM totals WHERE gain > 0
QUALIFY row_number() OVER (PARTITION BY advertiser_id ORDER BY gain DESC, product_id) <= 20
