WITH {staging},
rules(model, column_name, test) AS (VALUES
    ('stg_products', 'product_id', 'not_null'),
    ('stg_products', 'ean', 'not_null'),
    ('stg_products', 'category', 'not_null'),
    ('stg_products', 'unit_cost_eur', 'not_null'),
    ('stg_stores', 'store_id', 'not_null'),
    ('stg_price_history', 'product_id', 'not_null'),
    ('stg_price_history', 'list_price_eur', 'not_null'),
    ('stg_price_history', 'valid_from', 'not_null'),
    ('stg_promotions', 'promo_id', 'not_null'),
    ('stg_promotions', 'product_id', 'not_null'),
    ('stg_promotions', 'discount_pct', 'not_null'),
    ('stg_pos_sales', 'sale_date', 'not_null'),
    ('stg_pos_sales', 'store_id', 'not_null'),
    ('stg_pos_sales', 'product_id', 'not_null'),
    ('stg_pos_sales', 'units_sold', 'not_null'),
    ('stg_pos_sales', 'revenue_eur', 'not_null'),
    ('stg_competitor_prices', 'ean', 'not_null'),
    ('stg_competitor_prices', 'competitor_price_eur', 'not_null'),
    ('stg_competitor_prices', 'observed_at', 'not_null'),
    ('stg_weather', 'weather_date', 'not_null'),
    ('stg_weather', 'temp_max_c', 'not_null'),
    ('stg_products', 'product_id', 'unique'),
    ('stg_products', 'ean', 'unique'),
    ('stg_stores', 'store_id', 'unique'),
    ('stg_promotions', 'promo_id', 'unique'),
    ('stg_weather', 'weather_date', 'unique'),
    ('stg_products', 'category', 'accepted_values'),
    ('stg_stores', 'region', 'accepted_values'),
    ('stg_stores', 'store_format', 'accepted_values'),
    ('stg_promotions', 'discount_pct', 'accepted_values'),
    ('stg_price_history', 'product_id', 'relationships'),
    ('stg_promotions', 'product_id', 'relationships'),
    ('stg_pos_sales', 'product_id', 'relationships'),
    ('stg_pos_sales', 'store_id', 'relationships')
),
counts(model, column_name, test, failures) AS (
    SELECT 'stg_products', 'product_id', 'not_null', count(*) FILTER (WHERE product_id IS NULL) FROM stg_products
    UNION ALL
    SELECT 'stg_products', 'ean', 'not_null', count(*) FILTER (WHERE ean IS NULL) FROM stg_products
    UNION ALL
    SELECT 'stg_products', 'category', 'not_null', count(*) FILTER (WHERE category IS NULL) FROM stg_products
    UNION ALL
    SELECT 'stg_products', 'unit_cost_eur', 'not_null', count(*) FILTER (WHERE unit_cost_eur IS NULL) FROM stg_products
    UNION ALL
    SELECT 'stg_stores', 'store_id', 'not_null', count(*) FILTER (WHERE store_id IS NULL) FROM stg_stores
    UNION ALL
    SELECT 'stg_price_history', 'product_id', 'not_null', count(*) FILTER (WHERE product_id IS NULL) FROM stg_price_history
    UNION ALL
    SELECT 'stg_price_history', 'list_price_eur', 'not_null', count(*) FILTER (WHERE list_price_eur IS NULL) FROM stg_price_history
    UNION ALL
    SELECT 'stg_price_history', 'valid_from', 'not_null', count(*) FILTER (WHERE valid_from IS NULL) FROM stg_price_history
    UNION ALL
    SELECT 'stg_promotions', 'promo_id', 'not_null', count(*) FILTER (WHERE promo_id IS NULL) FROM stg_promotions
    UNION ALL
    SELECT 'stg_promotions', 'product_id', 'not_null', count(*) FILTER (WHERE product_id IS NULL) FROM stg_promotions
    UNION ALL
    SELECT 'stg_promotions', 'discount_pct', 'not_null', count(*) FILTER (WHERE discount_pct IS NULL) FROM stg_promotions
    UNION ALL
    SELECT 'stg_pos_sales', 'sale_date', 'not_null', count(*) FILTER (WHERE sale_date IS NULL) FROM stg_pos_sales
    UNION ALL
    SELECT 'stg_pos_sales', 'store_id', 'not_null', count(*) FILTER (WHERE store_id IS NULL) FROM stg_pos_sales
    UNION ALL
    SELECT 'stg_pos_sales', 'product_id', 'not_null', count(*) FILTER (WHERE product_id IS NULL) FROM stg_pos_sales
    UNION ALL
    SELECT 'stg_pos_sales', 'units_sold', 'not_null', count(*) FILTER (WHERE units_sold IS NULL) FROM stg_pos_sales
    UNION ALL
    SELECT 'stg_pos_sales', 'revenue_eur', 'not_null', count(*) FILTER (WHERE revenue_eur IS NULL) FROM stg_pos_sales
    UNION ALL
    SELECT 'stg_competitor_prices', 'ean', 'not_null', count(*) FILTER (WHERE ean IS NULL) FROM stg_competitor_prices
    UNION ALL
    SELECT 'stg_competitor_prices', 'competitor_price_eur', 'not_null', count(*) FILTER (WHERE competitor_price_eur IS NULL) FROM stg_competitor_prices
    UNION ALL
    SELECT 'stg_competitor_prices', 'observed_at', 'not_null', count(*) FILTER (WHERE observed_at IS NULL) FROM stg_competitor_prices
    UNION ALL
    SELECT 'stg_weather', 'weather_date', 'not_null', count(*) FILTER (WHERE weather_date IS NULL) FROM stg_weather
    UNION ALL
    SELECT 'stg_weather', 'temp_max_c', 'not_null', count(*) FILTER (WHERE temp_max_c IS NULL) FROM stg_weather
    UNION ALL
    SELECT 'stg_products', 'product_id', 'unique', (SELECT count(*) FROM (SELECT product_id FROM stg_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1))
    UNION ALL
    SELECT 'stg_products', 'ean', 'unique', (SELECT count(*) FROM (SELECT ean FROM stg_products WHERE ean IS NOT NULL GROUP BY ean HAVING count(*) > 1))
    UNION ALL
    SELECT 'stg_stores', 'store_id', 'unique', (SELECT count(*) FROM (SELECT store_id FROM stg_stores WHERE store_id IS NOT NULL GROUP BY store_id HAVING count(*) > 1))
    UNION ALL
    SELECT 'stg_promotions', 'promo_id', 'unique', (SELECT count(*) FROM (SELECT promo_id FROM stg_promotions WHERE promo_id IS NOT NULL GROUP BY promo_id HAVING count(*) > 1))
    UNION ALL
    SELECT 'stg_weather', 'weather_date', 'unique', (SELECT count(*) FROM (SELECT weather_date FROM stg_weather WHERE weather_date IS NOT NULL GROUP BY weather_date HAVING count(*) > 1))
    UNION ALL
    SELECT 'stg_products', 'category', 'accepted_values', count(DISTINCT category) FILTER (WHERE category NOT IN ('Bier', 'Wasser', 'Softdrinks', 'Saft', 'Wein', 'Spirituosen')) FROM stg_products
    UNION ALL
    SELECT 'stg_stores', 'region', 'accepted_values', count(DISTINCT region) FILTER (WHERE region NOT IN ('Berlin', 'Brandenburg')) FROM stg_stores
    UNION ALL
    SELECT 'stg_stores', 'store_format', 'accepted_values', count(DISTINCT store_format) FILTER (WHERE store_format NOT IN ('Kompakt', 'Standard', 'XL')) FROM stg_stores
    UNION ALL
    SELECT 'stg_promotions', 'discount_pct', 'accepted_values', count(DISTINCT discount_pct) FILTER (WHERE discount_pct NOT IN (10, 15, 20, 25)) FROM stg_promotions
    UNION ALL
    SELECT 'stg_price_history', 'product_id', 'relationships', count(*) FROM stg_price_history k WHERE k.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_products p WHERE p.product_id = k.product_id)
    UNION ALL
    SELECT 'stg_promotions', 'product_id', 'relationships', count(*) FROM stg_promotions k WHERE k.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_products p WHERE p.product_id = k.product_id)
    UNION ALL
    SELECT 'stg_pos_sales', 'product_id', 'relationships', count(*) FROM stg_pos_sales k WHERE k.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_products p WHERE p.product_id = k.product_id)
    UNION ALL
    SELECT 'stg_pos_sales', 'store_id', 'relationships', count(*) FROM stg_pos_sales k WHERE k.store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_stores p WHERE p.store_id = k.store_id)
)
SELECT r.model, r.column_name, r.test, CAST(coalesce(c.failures, 0) AS BIGINT) AS failures,
       coalesce(c.failures, 0) = 0 AS passed
FROM rules r LEFT JOIN counts c USING (model, column_name, test)
