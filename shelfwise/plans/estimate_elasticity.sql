WITH {staging},
daily AS (
    SELECT s.product_id, pr.category, s.sale_date,
           ln(CAST(sum(s.units_sold) AS DOUBLE)) AS y,
           ln(avg(CAST(s.unit_price_eur AS DOUBLE)) / CAST(any_value(pr.initial_list_price_eur) AS DOUBLE)) AS x
    FROM stg_pos_sales s JOIN product_rows pr ON pr.product_id = s.product_id
    WHERE s.is_promo = false AND s.units_sold > 0 AND s.unit_price_eur > 0 AND s.sale_date IS NOT NULL
      AND pr.initial_list_price_eur > 0
    GROUP BY s.product_id, pr.category, s.sale_date
),
means AS (SELECT product_id, avg(x) AS mx, avg(y) AS my, min(x) = max(x) AS flat FROM daily GROUP BY product_id),
centred AS (
    SELECT d.category, d.product_id, CASE WHEN m.flat THEN 0.0 ELSE d.x - m.mx END AS cx, d.y - m.my AS cy
    FROM daily d JOIN means m USING (product_id)
)
SELECT category, CASE WHEN sum(cx * cx) <> 0 THEN sum(cx * cy) / sum(cx * cx) END AS elasticity,
       count(*) AS product_days, count(DISTINCT product_id) AS products
FROM centred GROUP BY category
