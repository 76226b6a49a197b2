WITH {staging}
SELECT * FROM stg_pos_sales
