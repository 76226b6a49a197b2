SELECT 'RAW_PRODUCTS' AS table_name, count(*) AS row_count FROM raw_products
UNION ALL SELECT 'RAW_STORES', count(*) FROM raw_stores
UNION ALL SELECT 'RAW_PRICE_HISTORY', count(*) FROM raw_price_history
UNION ALL SELECT 'RAW_PROMOTIONS', count(*) FROM raw_promotions
UNION ALL SELECT 'RAW_POS_SALES', count(*) FROM raw_pos_sales
UNION ALL SELECT 'RAW_COMPETITOR_PRICES', count(*) FROM raw_competitor_prices
UNION ALL SELECT 'RAW_WEATHER', count(*) FROM raw_weather
