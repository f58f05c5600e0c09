-- The entries of each advertiser's last week, with their rank on the stored date before.
WITH entries AS (
    SELECT advertiser_id, date, product_id, max(views) AS views FROM top_products GROUP BY ALL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY advertiser_id, date ORDER BY views DESC, product_id)::INTEGER AS rank,
           dense_rank() OVER (PARTITION BY advertiser_id ORDER BY date) AS issue,
           max(date) OVER (PARTITION BY advertiser_id) AS latest_date
    FROM entries
)
SELECT later.advertiser_id, later.date, later.product_id, later.views, later.rank,
       earlier.rank AS previous_rank, earlier.rank - later.rank AS places_gained
FROM numbered AS later
LEFT JOIN numbered AS earlier ON earlier.advertiser_id = later.advertiser_id
                             AND earlier.product_id = later.product_id AND earlier.issue = later.issue - 1
WHERE later.date >= later.latest_date - 6
