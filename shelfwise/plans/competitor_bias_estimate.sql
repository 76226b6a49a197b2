WITH {staging},
matched AS (
    SELECT q.competitor_name, q.observed_at, q.competitor_price_eur, p.product_id
    FROM stg_competitor_prices q JOIN product_rows p ON p.ean = q.ean
    WHERE q.competitor_price_eur IS NOT NULL AND q.observed_at IS NOT NULL
),
keys AS (SELECT DISTINCT product_id, observed_at FROM matched),
listed AS (
    SELECT * FROM (
        SELECT k.product_id, k.observed_at, h.list_price_eur,
               row_number() OVER (PARTITION BY k.product_id, k.observed_at ORDER BY h.valid_from DESC, h.list_price_eur DESC) AS rn
        FROM keys k JOIN stg_price_history h
          ON h.product_id = k.product_id AND h.list_price_eur IS NOT NULL AND h.valid_from IS NOT NULL
         AND k.observed_at BETWEEN h.valid_from AND coalesce(h.valid_to, DATE '9999-12-31')) WHERE rn = 1
),
ratios AS (
    SELECT m.competitor_name, CAST(m.competitor_price_eur AS DOUBLE) / CAST(l.list_price_eur AS DOUBLE) AS ratio
    FROM matched m JOIN listed l ON l.product_id = m.product_id AND l.observed_at = m.observed_at
    WHERE l.list_price_eur <> 0
)
SELECT competitor_name, count(*) AS quotes, median(ratio) AS median_ratio, avg(ratio) AS mean_ratio
FROM ratios GROUP BY competitor_name
