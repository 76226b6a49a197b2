WITH {staging},
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-07-01', DATE '2026-07-01', INTERVAL 1 DAY) t(d)),
cal AS (SELECT p.product_id, d.day FROM (SELECT DISTINCT product_id FROM stg_products WHERE product_id IS NOT NULL) p CROSS JOIN days d),
lp AS (
    SELECT * FROM (
        SELECT c.product_id, c.day, h.list_price_eur,
               row_number() OVER (PARTITION BY c.product_id, c.day ORDER BY h.valid_from DESC, h.list_price_eur DESC) AS rn
        FROM cal c JOIN stg_price_history h
          ON h.product_id = c.product_id AND h.list_price_eur IS NOT NULL AND h.valid_from IS NOT NULL
         AND c.day BETWEEN h.valid_from AND coalesce(h.valid_to, DATE '9999-12-31')) WHERE rn = 1
),
pr AS (
    SELECT * FROM (
        SELECT c.product_id, c.day, p.promo_id, p.discount_pct,
               row_number() OVER (PARTITION BY c.product_id, c.day
                                  ORDER BY p.promo_id DESC NULLS LAST, p.discount_pct DESC NULLS LAST) AS rn
        FROM cal c JOIN stg_promotions p
          ON p.product_id = c.product_id AND p.promo_start_date IS NOT NULL AND p.promo_end_date IS NOT NULL
         AND c.day BETWEEN p.promo_start_date AND p.promo_end_date) WHERE rn = 1
),
shelf AS (
    SELECT c.product_id, c.day, lp.list_price_eur,
           pr.product_id IS NOT NULL AS is_promo,
           CAST(coalesce(pr.discount_pct, 0) AS DECIMAL(5,2)) AS discount_pct,
           CAST(round(lp.list_price_eur * (1 - coalesce(pr.discount_pct, 0) * 0.01), 2) AS DECIMAL(10,2)) AS shelf_price_eur
    FROM cal c
    LEFT JOIN lp ON lp.product_id = c.product_id AND lp.day = c.day
    LEFT JOIN pr ON pr.product_id = c.product_id AND pr.day = c.day
),
params(category, base, elasticity, summer, winter) AS (VALUES
    ('Bier', 6.0, -1.3, 0.45, 0.0), ('Wasser', 8.0, -0.6, 0.55, 0.0), ('Softdrinks', 5.0, -1.0, 0.35, 0.0),
    ('Saft', 3.0, -0.9, 0.10, 0.05), ('Wein', 2.0, -0.8, 0.0, 0.30), ('Spirituosen', 1.2, -0.7, 0.0, 0.50)),
pairs AS (SELECT DISTINCT store_id, product_id FROM stg_pos_sales
          WHERE store_id IS NOT NULL AND product_id IS NOT NULL
            AND product_id IN (SELECT product_id FROM stg_products WHERE product_id IS NOT NULL)),
sizes(store_format, size_factor) AS (VALUES ('Kompakt', 0.6), ('Standard', 1.0), ('XL', 1.7)),
level AS (
    SELECT s.product_id, s.day, pr.category,
           CAST(k.base AS DOUBLE)
           * (1.0 + CAST(k.summer AS DOUBLE) * exp(-pow((dayofyear(s.day) - 200) / 45.0, 2) / 2.0)
                  + CAST(k.winter AS DOUBLE) * exp(-pow(least(dayofyear(s.day), 366 - dayofyear(s.day)) / 25.0, 2) / 2.0))
           * [0.85, 0.85, 0.9, 1.0, 1.35, 1.45, 0.0][isodow(s.day)]
           * CASE WHEN s.shelf_price_eur IS NOT NULL AND pr.initial_list_price_eur > 0 THEN
                 pow(greatest(CAST(s.shelf_price_eur AS DOUBLE), 0.01) / CAST(pr.initial_list_price_eur AS DOUBLE), CAST(k.elasticity AS DOUBLE))
                 * CASE WHEN s.is_promo THEN 1.25 ELSE 1.0 END END AS level
    FROM shelf s LEFT JOIN product_rows pr ON pr.product_id = s.product_id
    LEFT JOIN params k ON k.category = pr.category
),
expected AS (
    SELECT p.store_id, p.product_id, l.day, l.category, l.level * CAST(z.size_factor AS DOUBLE) AS expected_units
    FROM pairs p JOIN level l ON l.product_id = p.product_id
    LEFT JOIN store_rows st ON st.store_id = p.store_id
    LEFT JOIN sizes z ON z.store_format = st.store_format
),
actual AS (
    SELECT s.product_id, CAST(date_trunc('month', s.sale_date) AS DATE) AS month, sum(s.units_sold) AS units
    FROM stg_pos_sales s
    WHERE EXISTS (SELECT 1 FROM pairs p WHERE p.store_id = s.store_id AND p.product_id = s.product_id)
      AND s.sale_date BETWEEN DATE '2024-07-01' AND DATE '2026-06-30'
    GROUP BY ALL
),
actual_by_category AS (
    SELECT pr.category, a.month, sum(a.units) AS units FROM actual a JOIN product_rows pr ON pr.product_id = a.product_id
    GROUP BY ALL
),
expected_by_category AS (
    SELECT category, CAST(date_trunc('month', day) AS DATE) AS month, sum(expected_units) AS expected_units
    FROM expected GROUP BY ALL
)
SELECT e.category, e.month, e.expected_units, CAST(coalesce(a.units, 0) AS BIGINT) AS actual_units,
       CASE WHEN e.expected_units <> 0 THEN coalesce(a.units, 0) / e.expected_units END AS ratio
FROM expected_by_category e
LEFT JOIN actual_by_category a ON a.category IS NOT DISTINCT FROM e.category AND a.month = e.month
