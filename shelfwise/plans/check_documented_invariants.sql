WITH {staging},
days AS (SELECT CAST(d AS DATE) AS weather_date FROM range(DATE '2024-07-01', DATE '2026-07-01', INTERVAL 1 DAY) t(d)),
seen AS (SELECT weather_date, count(*) AS n FROM stg_weather WHERE weather_date IS NOT NULL GROUP BY weather_date),
results(invariant, failures) AS (
    SELECT 'product_id_format', count(*) FROM stg_products WHERE product_id IS NOT NULL AND NOT regexp_full_match(product_id, 'P[0-9]+')
    UNION ALL
    SELECT 'store_id_format', count(*) FROM stg_stores WHERE store_id IS NOT NULL AND NOT regexp_full_match(store_id, 'S[0-9]+')
    UNION ALL
    SELECT 'promo_id_format', count(*) FROM stg_promotions WHERE promo_id IS NOT NULL AND NOT regexp_full_match(promo_id, 'PR[0-9]+')
    UNION ALL
    SELECT 'ean_13_digits', count(*) FROM stg_products WHERE ean IS NOT NULL AND NOT regexp_full_match(ean, '[0-9]{13}')
    UNION ALL
    SELECT 'sales_grain', count(*) FROM (
        SELECT sale_date, store_id, product_id FROM stg_pos_sales
        WHERE sale_date IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL
        GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'one_current_price', count(*) FROM (
        SELECT product_id FROM stg_price_history WHERE product_id IS NOT NULL
        GROUP BY product_id HAVING count(*) FILTER (WHERE is_current) <> 1)
    UNION ALL
    SELECT 'weather_days',
           (SELECT count(*) FROM days d WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.weather_date = d.weather_date))
           + (SELECT count(*) FROM seen WHERE n > 1)
)
SELECT invariant, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM results
