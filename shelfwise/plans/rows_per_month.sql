WITH {staging}
SELECT strftime(sale_date, '%Y_%m') AS month, count(*) AS row_count FROM stg_pos_sales GROUP BY 1
UNION ALL
SELECT 'TOTAL', count(*) FROM stg_pos_sales
