WITH {staging}
SELECT sale_date, store_id, product_id, units_sold, unit_price_eur, is_promo
FROM stg_pos_sales
WHERE units_sold IS NOT NULL AND units_sold <> 0
