WITH {staging},
keys AS (SELECT DISTINCT product_id, sale_date FROM stg_pos_sales WHERE product_id IS NOT NULL AND sale_date IS NOT NULL),
ranked AS (
    SELECT k.product_id, k.sale_date, p.promo_id, p.discount_pct,
           row_number() OVER (PARTITION BY k.product_id, k.sale_date
                              ORDER BY p.promo_id DESC NULLS LAST, p.discount_pct DESC NULLS LAST) AS rn
    FROM keys k JOIN stg_promotions p
      ON p.product_id = k.product_id AND p.promo_start_date IS NOT NULL AND p.promo_end_date IS NOT NULL
     AND k.sale_date BETWEEN p.promo_start_date AND p.promo_end_date
)
SELECT s.sale_date, s.store_id, s.product_id,
       r.product_id IS NOT NULL AS on_promo,
       r.promo_id,
       CAST(CASE WHEN r.product_id IS NULL THEN 0 ELSE r.discount_pct END AS DECIMAL(5,2)) AS discount_pct
FROM stg_pos_sales s
LEFT JOIN ranked r ON r.rn = 1 AND r.product_id = s.product_id AND r.sale_date = s.sale_date
