-- Each recommendation request with its advertiser's latest list, or the reason why there is none.
WITH histories AS (
    SELECT 'TopProducts' AS model, advertiser_id, product_id, views::DOUBLE AS score, date FROM top_products
    UNION ALL
    SELECT 'TopCTR', advertiser_id, product_id, ctr, date FROM top_ctr_products
),
lists AS (
    SELECT *, row_number() OVER (PARTITION BY model, advertiser_id ORDER BY score DESC, product_id) AS place
    FROM histories AS stored
    WHERE date = (SELECT max(date) FROM histories WHERE advertiser_id = stored.advertiser_id AND model = stored.model)
)
SELECT request_id, coalesce(place, 0)::INTEGER AS rank,
       CASE WHEN place > 0 THEN 'ok'
            WHEN model IN ('TopProducts', 'TopCTR') THEN 'empty'
            ELSE 'invalid_model' END AS status,
       product_id, score
FROM api_requests LEFT JOIN lists USING (model, advertiser_id)
WHERE endpoint = 'recommendations'
