WITH {staging}
SELECT pr.category, CAST(date_trunc('month', s.sale_date) AS DATE) AS month,
       CAST(sum(s.revenue_eur) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(s.units_sold * pr.unit_cost_eur) AS DECIMAL(38,2)) AS cost,
       CAST(sum(s.revenue_eur) - sum(s.units_sold * pr.unit_cost_eur) AS DECIMAL(38,2)) AS margin,
       CASE WHEN sum(s.revenue_eur) <> 0
            THEN CAST(sum(s.revenue_eur) - sum(s.units_sold * pr.unit_cost_eur) AS DOUBLE)
                 / CAST(sum(s.revenue_eur) AS DOUBLE) * 100.0 END AS margin_pct
FROM stg_pos_sales s JOIN product_rows pr ON pr.product_id = s.product_id
WHERE s.sale_date IS NOT NULL AND s.revenue_eur IS NOT NULL AND pr.unit_cost_eur IS NOT NULL
GROUP BY pr.category, CAST(date_trunc('month', s.sale_date) AS DATE)
