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
),
events AS (
    SELECT product_id, valid_from AS change_date,
           lag(list_price_eur) OVER (PARTITION BY product_id ORDER BY valid_from) AS old_price_eur,
           list_price_eur AS new_price_eur,
           row_number() OVER (PARTITION BY product_id ORDER BY valid_from) AS n
    FROM built
)
, moves AS (
    SELECT product_id, change_date,
           CASE WHEN old_price_eur <> 0
                THEN (CAST(new_price_eur AS DOUBLE) / CAST(old_price_eur AS DOUBLE) - 1.0) * 100.0 END AS pct_change
    FROM events WHERE n > 1
),
windows AS (
    SELECT c.product_id, c.change_date, c.pct_change,
           coalesce(sum(s.units_sold) FILTER (WHERE s.sale_date BETWEEN c.change_date - 28 AND c.change_date - 1), 0) AS before,
           coalesce(sum(s.units_sold) FILTER (WHERE s.sale_date BETWEEN c.change_date AND c.change_date + 27), 0) AS after
    FROM moves c LEFT JOIN (SELECT * FROM stg_pos_sales QUALIFY loaded_at IS NOT DISTINCT FROM min(loaded_at) OVER (PARTITION BY source_file)) s ON s.product_id = c.product_id
     AND s.sale_date BETWEEN c.change_date - 28 AND c.change_date + 27
    GROUP BY c.product_id, c.change_date, c.pct_change
),
impact AS (
    SELECT product_id, change_date, pct_change, CAST(before AS BIGINT) AS units_before, CAST(after AS BIGINT) AS units_after
    FROM windows
)
SELECT i.product_id, pr.category, i.change_date, i.pct_change, i.units_before, i.units_after,
       CASE WHEN i.units_before > 0 AND i.units_after > 0 AND 1.0 + i.pct_change / 100.0 > 0
                 AND 1.0 + i.pct_change / 100.0 <> 1.0
            THEN ln(CAST(i.units_after AS DOUBLE) / i.units_before) / ln(1.0 + i.pct_change / 100.0) END AS elasticity
FROM impact i LEFT JOIN product_rows pr ON pr.product_id = i.product_id
