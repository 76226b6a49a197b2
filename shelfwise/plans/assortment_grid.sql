WITH {staging},
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-07-01', DATE '2026-07-01', INTERVAL 1 DAY) t(d)),
pairs AS (SELECT DISTINCT store_id, product_id FROM stg_pos_sales
          WHERE store_id IS NOT NULL AND product_id IS NOT NULL
            AND product_id IN (SELECT product_id FROM stg_products WHERE product_id IS NOT NULL)),
sizes(store_format, size_factor) AS (VALUES ('Kompakt', 0.6), ('Standard', 1.0), ('XL', 1.7))
SELECT p.store_id, p.product_id, d.day, CAST(z.size_factor AS DOUBLE) AS size_factor
FROM pairs p CROSS JOIN days d
LEFT JOIN store_rows s ON s.store_id = p.store_id
LEFT JOIN sizes z ON z.store_format = s.store_format
