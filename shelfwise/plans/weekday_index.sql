WITH {staging},
daily AS (
    SELECT pr.category, s.sale_date, sum(s.units_sold) AS units
    FROM stg_pos_sales s JOIN product_rows pr ON pr.product_id = s.product_id
    WHERE s.sale_date IS NOT NULL
    GROUP BY ALL
),
wd AS (
    SELECT category, CAST(isodow(sale_date) - 1 AS INTEGER) AS weekday, count(*) AS days,
           avg(CAST(units AS DOUBLE)) AS mean_units
    FROM daily GROUP BY ALL
)
SELECT w.category, w.weekday, w.days, w.mean_units,
       CASE WHEN t.mean_units <> 0 THEN w.mean_units / t.mean_units END AS index
FROM wd w LEFT JOIN wd t ON t.category IS NOT DISTINCT FROM w.category AND t.weekday = 3
