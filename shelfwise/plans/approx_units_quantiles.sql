WITH {staging},
rows AS (
    SELECT pr.category, s.units_sold FROM stg_pos_sales s LEFT JOIN product_rows pr ON pr.product_id = s.product_id
    WHERE s.units_sold IS NOT NULL
),
ranked AS (
    SELECT category, units_sold, row_number() OVER (PARTITION BY category ORDER BY units_sold) AS r,
           count(*) OVER (PARTITION BY category) AS n
    FROM rows
)
SELECT category, any_value(n) AS rows,
       CAST(min(units_sold) FILTER (WHERE r >= ceil(n * 50 / 100.0)) AS BIGINT) AS p50,
       CAST(min(units_sold) FILTER (WHERE r >= ceil(n * 90 / 100.0)) AS BIGINT) AS p90,
       CAST(min(units_sold) FILTER (WHERE r >= ceil(n * 99 / 100.0)) AS BIGINT) AS p99
FROM ranked GROUP BY category
