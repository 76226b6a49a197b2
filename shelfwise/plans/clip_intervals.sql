WITH {staging}
SELECT product_id, list_price_eur,
       greatest(valid_from, DATE '2024-07-01') AS valid_from,
       least(coalesce(valid_to, DATE '2026-06-30'), DATE '2026-06-30') AS valid_to
FROM stg_price_history
WHERE valid_from IS NOT NULL
  AND greatest(valid_from, DATE '2024-07-01') <= least(coalesce(valid_to, DATE '2026-06-30'), DATE '2026-06-30')
