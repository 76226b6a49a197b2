WITH {staging},
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-07-01', DATE '2026-07-01', INTERVAL 1 DAY) t(d)),
params(category, summer, winter) AS (VALUES ('Bier', 0.45, 0.0), ('Wasser', 0.55, 0.0), ('Softdrinks', 0.35, 0.0),
                                            ('Saft', 0.10, 0.05), ('Wein', 0.0, 0.30), ('Spirituosen', 0.0, 0.50)),
cal AS (SELECT p.product_id, d.day FROM (SELECT DISTINCT product_id FROM stg_products WHERE product_id IS NOT NULL) p CROSS JOIN days d)
SELECT c.product_id, c.day, pr.category,
       1.0 + CAST(k.summer AS DOUBLE) * exp(-pow((dayofyear(c.day) - 200) / 45.0, 2) / 2.0)
           + CAST(k.winter AS DOUBLE) * exp(-pow(least(dayofyear(c.day), 366 - dayofyear(c.day)) / 25.0, 2) / 2.0) AS seasonality
FROM cal c LEFT JOIN product_rows pr ON pr.product_id = c.product_id
LEFT JOIN params k ON k.category = pr.category
