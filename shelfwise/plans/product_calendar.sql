WITH {staging},
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-07-01', DATE '2026-07-01', INTERVAL 1 DAY) t(d))
SELECT p.product_id, d.day
FROM (SELECT DISTINCT product_id FROM stg_products WHERE product_id IS NOT NULL) p CROSS JOIN days d
