WITH {staging},
weather AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT weather_date, temp_max_c, temp_min_c, precipitation_mm,
               row_number() OVER (PARTITION BY weather_date ORDER BY loaded_at DESC) AS rn
        FROM stg_weather WHERE weather_date IS NOT NULL) WHERE rn = 1
),
daily AS (
    SELECT s.sale_date AS day, pr.category, CAST(sum(s.units_sold) AS BIGINT) AS units
    FROM stg_pos_sales s LEFT JOIN product_rows pr ON pr.product_id = s.product_id
    WHERE s.sale_date IS NOT NULL
    GROUP BY s.sale_date, pr.category
)
SELECT d.day, d.category, d.units, w.temp_max_c, w.temp_min_c, w.precipitation_mm
FROM daily d LEFT JOIN weather w ON w.weather_date = d.day
