WITH {staging}
SELECT 'stg_products' AS model, 'product_id' AS column_name, CAST(product_id AS VARCHAR) AS value, count(*) AS occurrences
FROM stg_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_products' AS model, 'ean' AS column_name, CAST(ean AS VARCHAR) AS value, count(*) AS occurrences
FROM stg_products WHERE ean IS NOT NULL GROUP BY ean HAVING count(*) > 1
UNION ALL
SELECT 'stg_stores' AS model, 'store_id' AS column_name, CAST(store_id AS VARCHAR) AS value, count(*) AS occurrences
FROM stg_stores WHERE store_id IS NOT NULL GROUP BY store_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_promotions' AS model, 'promo_id' AS column_name, CAST(promo_id AS VARCHAR) AS value, count(*) AS occurrences
FROM stg_promotions WHERE promo_id IS NOT NULL GROUP BY promo_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_weather' AS model, 'weather_date' AS column_name, strftime(weather_date, '%Y-%m-%d') AS value, count(*) AS occurrences
FROM stg_weather WHERE weather_date IS NOT NULL GROUP BY weather_date HAVING count(*) > 1
