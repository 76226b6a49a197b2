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
matched AS (
    SELECT q.competitor_name, q.ean, q.observed_at, q.competitor_price_eur, q.feed_source, p.product_id
    FROM stg_competitor_prices q JOIN product_rows p ON p.ean = q.ean
)
SELECT m.competitor_name, m.product_id, m.observed_at, m.competitor_price_eur, s.shelf_price_eur,
       CASE WHEN s.shelf_price_eur <> 0
            THEN (CAST(m.competitor_price_eur AS DOUBLE) / CAST(s.shelf_price_eur AS DOUBLE) - 1.0) * 100.0 END AS gap_pct
FROM matched m LEFT JOIN shelf s ON s.product_id = m.product_id AND s.day = m.observed_at
WHERE m.observed_at IS NOT NULL AND m.competitor_price_eur IS NOT NULL
