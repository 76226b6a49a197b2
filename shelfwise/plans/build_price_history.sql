WITH {staging},
changes AS (
    SELECT product_id, valid_from, max(list_price_eur) AS list_price_eur
    FROM stg_price_history
    WHERE product_id IS NOT NULL AND valid_from IS NOT NULL AND list_price_eur IS NOT NULL
    GROUP BY product_id, valid_from
),
built AS (
    SELECT product_id, valid_from,
           coalesce(lead(valid_from) OVER w - 1, DATE '9999-12-31') AS valid_to,
           list_price_eur,
           lead(valid_from) OVER w IS NULL AS is_current
    FROM changes
    WINDOW w AS (PARTITION BY product_id ORDER BY valid_from)
)
SELECT * FROM built
