WITH {staging}
SELECT * FROM stg_competitor_prices
