WITH {staging},
keys AS (SELECT DISTINCT product_id, sale_date FROM stg_pos_sales WHERE product_id IS NOT NULL AND sale_date IS NOT NULL),
ranked AS (
    SELECT k.product_id, k.sale_date, h.list_price_eur,
           row_number() OVER (PARTITION BY k.product_id, k.sale_date
                              ORDER BY h.valid_from DESC, h.list_price_eur DESC) AS rn
    FROM keys k JOIN stg_price_history h
      ON h.product_id = k.product_id AND h.list_price_eur IS NOT NULL AND h.valid_from IS NOT NULL
     AND k.sale_date BETWEEN h.valid_from AND coalesce(h.valid_to, DATE '9999-12-31')
)
SELECT s.sale_date, s.store_id, s.product_id, s.unit_price_eur, r.list_price_eur
FROM stg_pos_sales s
LEFT JOIN ranked r ON r.rn = 1 AND r.product_id = s.product_id AND r.sale_date = s.sale_date
