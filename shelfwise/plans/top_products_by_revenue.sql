WITH {staging},
monthly AS (
    SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, product_id,
           CAST(sum(revenue_eur) AS DECIMAL(38,2)) AS revenue
    FROM stg_pos_sales
    WHERE sale_date IS NOT NULL AND product_id IS NOT NULL AND revenue_eur IS NOT NULL
    GROUP BY 1, 2
),
ranked AS (
    SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY revenue DESC, product_id ASC) AS INTEGER) AS rank,
           product_id, revenue
    FROM monthly
)
SELECT month, rank, product_id, revenue FROM ranked WHERE rank <= 10
