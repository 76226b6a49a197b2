WITH {staging}
SELECT * FROM stg_promotions
