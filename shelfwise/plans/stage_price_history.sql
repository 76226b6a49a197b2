WITH {staging}
SELECT * FROM stg_price_history
