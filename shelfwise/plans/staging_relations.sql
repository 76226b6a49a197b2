stg_products AS (
    SELECT product_id, ean, product_name, category, brand, unit_size,
           CAST(unit_cost AS DECIMAL(10,2)) AS unit_cost_eur,
           CAST(initial_list_price AS DECIMAL(10,2)) AS initial_list_price_eur,
           _source_file AS source_file, _loaded_at AS loaded_at
    FROM raw_products
),
stg_stores AS (
    SELECT store_id, store_name, city, region, store_format,
           CAST(opened_date AS DATE) AS opened_date,
           _source_file AS source_file, _loaded_at AS loaded_at
    FROM raw_stores
),
stg_price_history AS (
    SELECT product_id, CAST(list_price AS DECIMAL(10,2)) AS list_price_eur,
           CAST(valid_from AS DATE) AS valid_from, CAST(valid_to AS DATE) AS valid_to,
           CAST(valid_to AS DATE) = DATE '9999-12-31' AS is_current,
           _source_file AS source_file, _loaded_at AS loaded_at
    FROM raw_price_history
),
stg_promotions AS (
    SELECT promo_id, product_id,
           CAST(start_date AS DATE) AS promo_start_date, CAST(end_date AS DATE) AS promo_end_date,
           CAST(discount_pct AS DECIMAL(5,2)) AS discount_pct,
           CAST(date_diff('day', CAST(start_date AS DATE), CAST(end_date AS DATE)) + 1 AS INTEGER) AS promo_duration_days,
           _source_file AS source_file, _loaded_at AS loaded_at
    FROM raw_promotions
),
stg_pos_sales AS (
    SELECT CAST(sale_date AS DATE) AS sale_date, store_id, product_id,
           CAST(units_sold AS DECIMAL(10,0)) AS units_sold,
           CAST(unit_price AS DECIMAL(10,2)) AS unit_price_eur,
           CAST(promo_flag AS DECIMAL(1,0)) = 1 AS is_promo,
           CAST(CAST(units_sold AS DECIMAL(10,0)) * CAST(unit_price AS DECIMAL(10,2)) AS DECIMAL(21,2)) AS revenue_eur,
           _source_file AS source_file, _loaded_at AS loaded_at
    FROM raw_pos_sales
),
stg_competitor_prices AS (
    SELECT json_extract_string(r.rec, '$.competitor') AS competitor_name,
           json_extract_string(r.rec, '$.ean') AS ean,
           CAST(json_extract_string(r.rec, '$.price') AS DECIMAL(10,2)) AS competitor_price_eur,
           CAST(json_extract_string(r.rec, '$.observed_at') AS DATE) AS observed_at,
           json_extract_string(r.raw_json, '$.source') AS feed_source,
           r._source_file AS source_file, r._loaded_at AS loaded_at
    FROM (SELECT c.raw_json, c._source_file, c._loaded_at,
                 unnest(CAST(json_extract(c.raw_json, '$.records') AS JSON[])) AS rec
          FROM raw_competitor_prices c) r
),
stg_weather AS (
    SELECT CAST(json_extract_string(d.raw_json, '$.daily.time[' || d.i || ']') AS DATE) AS weather_date,
           CAST(json_extract_string(d.raw_json, '$.daily.temperature_2m_max[' || d.i || ']') AS DECIMAL(5,1)) AS temp_max_c,
           CAST(json_extract_string(d.raw_json, '$.daily.temperature_2m_min[' || d.i || ']') AS DECIMAL(5,1)) AS temp_min_c,
           CAST(json_extract_string(d.raw_json, '$.daily.precipitation_sum[' || d.i || ']') AS DECIMAL(5,1)) AS precipitation_mm,
           d._source_file AS source_file, d._loaded_at AS loaded_at
    FROM (SELECT w.raw_json, w._source_file, w._loaded_at,
                 unnest(range(CAST(coalesce(json_array_length(w.raw_json, '$.daily.time'), 0) AS BIGINT))) AS i
          FROM raw_weather w) d
),
product_rows AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id
                                     ORDER BY loaded_at DESC, initial_list_price_eur DESC NULLS LAST) AS rn
        FROM stg_products WHERE product_id IS NOT NULL) WHERE rn = 1
),
store_rows AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY store_id
                                     ORDER BY loaded_at DESC, opened_date DESC NULLS LAST) AS rn
        FROM stg_stores WHERE store_id IS NOT NULL) WHERE rn = 1
)
