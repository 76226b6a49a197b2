WITH {staging}
SELECT * FROM stg_stores
