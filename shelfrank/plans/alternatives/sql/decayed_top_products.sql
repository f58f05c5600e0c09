-- The 20 best products when a view's weight halves with each whole week of age.
WITH counted_views AS (
    SELECT * FROM product_views
    WHERE advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
      AND product_id IS NOT NULL AND date <= DATE '2024-12-20'
),
scores AS (
    SELECT advertiser_id, product_id, count(*) AS views,
           round(sum(pow(0.5, (DATE '2024-12-20' - date) // 7)), 12) AS score
    FROM counted_views GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY advertiser_id ORDER BY score DESC, product_id)::INTEGER AS rank
FROM scores QUALIFY rank <= 20
