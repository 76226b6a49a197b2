WITH {staging},
mondays AS (SELECT CAST(d AS DATE) AS monday FROM range(DATE '2024-07-01', DATE '2026-07-01', INTERVAL 1 DAY) t(d)
            WHERE isodow(CAST(d AS DATE)) = 1),
covered AS (SELECT product_id, ean FROM product_rows
            WHERE ean IN (SELECT ean FROM stg_competitor_prices WHERE ean IS NOT NULL)),
priced AS (
    SELECT * FROM (
        SELECT c.ean, c.product_id, m.monday, h.list_price_eur,
               row_number() OVER (PARTITION BY c.product_id, m.monday ORDER BY h.valid_from DESC, h.list_price_eur DESC) AS rn
        FROM covered c CROSS JOIN mondays m
        JOIN stg_price_history h
          ON h.product_id = c.product_id AND h.list_price_eur IS NOT NULL AND h.valid_from IS NOT NULL
         AND m.monday BETWEEN h.valid_from AND coalesce(h.valid_to, DATE '9999-12-31')) WHERE rn = 1
),
competitors(competitor_name, bias) AS (VALUES ('Trinkfix Discount', CAST(0.97 AS DECIMAL(4,2))), ('Kistenkönig', CAST(1.02 AS DECIMAL(4,2))))
SELECT c.competitor_name, s.ean, s.product_id, s.monday,
       CAST(greatest(round(s.list_price_eur * c.bias, 2), CAST(0.29 AS DECIMAL(10,2))) AS DECIMAL(10,2)) AS expected_price_eur
FROM priced s CROSS JOIN competitors c
