WITH {staging},
failing AS (
    SELECT 'stg_products' AS model, 'product_id' AS column_name, source_file FROM stg_products WHERE product_id IS NULL
    UNION ALL
    SELECT 'stg_products' AS model, 'ean' AS column_name, source_file FROM stg_products WHERE ean IS NULL
    UNION ALL
    SELECT 'stg_products' AS model, 'category' AS column_name, source_file FROM stg_products WHERE category IS NULL
    UNION ALL
    SELECT 'stg_products' AS model, 'unit_cost_eur' AS column_name, source_file FROM stg_products WHERE unit_cost_eur IS NULL
    UNION ALL
    SELECT 'stg_stores' AS model, 'store_id' AS column_name, source_file FROM stg_stores WHERE store_id IS NULL
    UNION ALL
    SELECT 'stg_price_history' AS model, 'product_id' AS column_name, source_file FROM stg_price_history WHERE product_id IS NULL
    UNION ALL
    SELECT 'stg_price_history' AS model, 'list_price_eur' AS column_name, source_file FROM stg_price_history WHERE list_price_eur IS NULL
    UNION ALL
    SELECT 'stg_price_history' AS model, 'valid_from' AS column_name, source_file FROM stg_price_history WHERE valid_from IS NULL
    UNION ALL
    SELECT 'stg_promotions' AS model, 'promo_id' AS column_name, source_file FROM stg_promotions WHERE promo_id IS NULL
    UNION ALL
    SELECT 'stg_promotions' AS model, 'product_id' AS column_name, source_file FROM stg_promotions WHERE product_id IS NULL
    UNION ALL
    SELECT 'stg_promotions' AS model, 'discount_pct' AS column_name, source_file FROM stg_promotions WHERE discount_pct IS NULL
    UNION ALL
    SELECT 'stg_pos_sales' AS model, 'sale_date' AS column_name, source_file FROM stg_pos_sales WHERE sale_date IS NULL
    UNION ALL
    SELECT 'stg_pos_sales' AS model, 'store_id' AS column_name, source_file FROM stg_pos_sales WHERE store_id IS NULL
    UNION ALL
    SELECT 'stg_pos_sales' AS model, 'product_id' AS column_name, source_file FROM stg_pos_sales WHERE product_id IS NULL
    UNION ALL
    SELECT 'stg_pos_sales' AS model, 'units_sold' AS column_name, source_file FROM stg_pos_sales WHERE units_sold IS NULL
    UNION ALL
    SELECT 'stg_pos_sales' AS model, 'revenue_eur' AS column_name, source_file FROM stg_pos_sales WHERE revenue_eur IS NULL
    UNION ALL
    SELECT 'stg_competitor_prices' AS model, 'ean' AS column_name, source_file FROM stg_competitor_prices WHERE ean IS NULL
    UNION ALL
    SELECT 'stg_competitor_prices' AS model, 'competitor_price_eur' AS column_name, source_file FROM stg_competitor_prices WHERE competitor_price_eur IS NULL
    UNION ALL
    SELECT 'stg_competitor_prices' AS model, 'observed_at' AS column_name, source_file FROM stg_competitor_prices WHERE observed_at IS NULL
    UNION ALL
    SELECT 'stg_weather' AS model, 'weather_date' AS column_name, source_file FROM stg_weather WHERE weather_date IS NULL
    UNION ALL
    SELECT 'stg_weather' AS model, 'temp_max_c' AS column_name, source_file FROM stg_weather WHERE temp_max_c IS NULL
)
SELECT model, column_name, source_file, count(*) AS failures
FROM failing
GROUP BY model, column_name, source_file
