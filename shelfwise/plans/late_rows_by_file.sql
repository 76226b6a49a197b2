WITH {staging}
SELECT source_file, count(*) AS late_rows, min(sale_date) AS first_sale_date, max(sale_date) AS last_sale_date
FROM stg_pos_sales
WHERE sale_date IS NOT NULL
  AND regexp_matches(source_file, 'pos_sales_([0-9]{4})_([0-9]{2})[^/]*$')
  AND strftime(sale_date, '%Y_%m') <> regexp_extract(source_file, 'pos_sales_([0-9]{4})_([0-9]{2})[^/]*$', 1)
                                       || '_' || regexp_extract(source_file, 'pos_sales_([0-9]{4})_([0-9]{2})[^/]*$', 2)
GROUP BY source_file
