WITH {staging}
SELECT 'stg_price_history' AS model, 'product_id' AS column_name, k.product_id AS value, count(*) AS child_rows
FROM stg_price_history k WHERE k.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_products p WHERE p.product_id = k.product_id) GROUP BY k.product_id
UNION ALL
SELECT 'stg_promotions' AS model, 'product_id' AS column_name, k.product_id AS value, count(*) AS child_rows
FROM stg_promotions k WHERE k.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_products p WHERE p.product_id = k.product_id) GROUP BY k.product_id
UNION ALL
SELECT 'stg_pos_sales' AS model, 'product_id' AS column_name, k.product_id AS value, count(*) AS child_rows
FROM stg_pos_sales k WHERE k.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_products p WHERE p.product_id = k.product_id) GROUP BY k.product_id
UNION ALL
SELECT 'stg_pos_sales' AS model, 'store_id' AS column_name, k.store_id AS value, count(*) AS child_rows
FROM stg_pos_sales k WHERE k.store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_stores p WHERE p.store_id = k.store_id) GROUP BY k.store_id
