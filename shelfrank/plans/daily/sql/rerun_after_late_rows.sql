-- The ranking from the rows that came in time, against that from all rows.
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
first_lists AS (
    SELECT advertiser_id, product_id, count(*) AS views FROM counted_views
    WHERE received_at <= TIMESTAMP '2024-12-21 23:00:00'
    GROUP BY advertiser_id, product_id
    QUALIFY row_number() OVER (PARTITION BY advertiser_id ORDER BY views DESC, product_id) <= 20
)
SELECT advertiser_id, product_id, CASE WHEN first_lists.views IS NULL THEN 2 ELSE 1 END AS written_by,
       coalesce(first_lists.views, view_lists.views) AS published_views, view_lists.views AS snapshot_views
FROM first_lists FULL JOIN view_lists USING (advertiser_id, product_id)
