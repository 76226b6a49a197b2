WITH {staging}
SELECT * FROM stg_weather
