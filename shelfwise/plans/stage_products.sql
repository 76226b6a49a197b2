WITH {staging}
SELECT * FROM stg_products
