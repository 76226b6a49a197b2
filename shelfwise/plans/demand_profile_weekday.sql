WITH {staging}
SELECT p.category, CAST(isodow(s.sale_date) - 1 AS INTEGER) AS weekday, s.is_promo,
       CAST(coalesce(sum(s.units_sold), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(s.revenue_eur), 0) AS DECIMAL(38,2)) AS revenue,
       count(DISTINCT s.sale_date) AS days
FROM stg_pos_sales s LEFT JOIN product_rows p ON s.product_id = p.product_id
GROUP BY ALL
