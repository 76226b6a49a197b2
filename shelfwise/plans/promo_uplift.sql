WITH {staging},
counted AS (
    SELECT product_id,
           count(*) FILTER (WHERE is_promo) AS promo_rows,
           count(*) FILTER (WHERE NOT is_promo) AS base_rows,
           avg(CAST(units_sold AS DOUBLE)) FILTER (WHERE is_promo) AS promo_avg_units,
           avg(CAST(units_sold AS DOUBLE)) FILTER (WHERE NOT is_promo) AS base_avg_units
    FROM stg_pos_sales
    WHERE product_id IS NOT NULL AND units_sold IS NOT NULL AND is_promo IS NOT NULL
    GROUP BY product_id
)
SELECT product_id, promo_rows, base_rows, promo_avg_units, base_avg_units,
       CASE WHEN base_avg_units <> 0 THEN promo_avg_units / base_avg_units END AS uplift
FROM counted
