WITH {staging}
SELECT q.competitor_name, q.ean, q.observed_at, q.competitor_price_eur, q.feed_source, p.product_id
FROM stg_competitor_prices q JOIN product_rows p ON p.ean = q.ean
