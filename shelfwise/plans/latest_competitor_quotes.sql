WITH {staging},
q AS (
    SELECT *, row_number() OVER (PARTITION BY competitor_name, ean
                                 ORDER BY observed_at DESC, loaded_at DESC, competitor_price_eur ASC) AS rn,
           count(*) OVER (PARTITION BY competitor_name, ean) AS quotes
    FROM stg_competitor_prices
    WHERE competitor_name IS NOT NULL AND ean IS NOT NULL AND observed_at IS NOT NULL AND competitor_price_eur IS NOT NULL
)
SELECT competitor_name, ean, observed_at, competitor_price_eur, quotes FROM q WHERE rn = 1
