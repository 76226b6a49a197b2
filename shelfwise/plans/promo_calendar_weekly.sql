WITH {staging},
mondays AS (SELECT CAST(d AS DATE) AS week_start FROM range(DATE '2024-07-01', DATE '2026-07-01', INTERVAL 1 DAY) t(d)
            WHERE isodow(CAST(d AS DATE)) = 1),
running AS (
    SELECT m.week_start, p.promo_id, p.product_id, p.discount_pct
    FROM stg_promotions p JOIN mondays m
      ON p.promo_start_date IS NOT NULL AND p.promo_end_date IS NOT NULL
     AND p.promo_start_date <= p.promo_end_date
     AND m.week_start <= p.promo_end_date AND m.week_start + 6 >= p.promo_start_date
)
SELECT r.week_start, pr.category, count(*) AS promotions, count(DISTINCT r.product_id) AS products,
       avg(CAST(r.discount_pct AS DOUBLE)) AS avg_discount_pct
FROM running r LEFT JOIN product_rows pr ON pr.product_id = r.product_id
GROUP BY r.week_start, pr.category
