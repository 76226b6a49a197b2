WITH {staging}
SELECT sr.store_format, CAST(date_trunc('month', s.sale_date) AS DATE) AS month,
       count(DISTINCT s.store_id) AS stores,
       CAST(sum(s.units_sold) AS BIGINT) AS units,
       CAST(sum(s.revenue_eur) AS DECIMAL(38,2)) AS revenue,
       CASE WHEN count(DISTINCT s.store_id) > 0
            THEN CAST(sum(s.revenue_eur) AS DOUBLE) / count(DISTINCT s.store_id) END AS revenue_per_store
FROM stg_pos_sales s LEFT JOIN store_rows sr ON sr.store_id = s.store_id
WHERE s.sale_date IS NOT NULL
GROUP BY sr.store_format, CAST(date_trunc('month', s.sale_date) AS DATE)
