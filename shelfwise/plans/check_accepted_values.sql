WITH {staging}
SELECT 'stg_products' AS model, 'category' AS column_name, category AS value, count(*) AS occurrences
FROM stg_products WHERE category IS NOT NULL AND category NOT IN ('Bier', 'Wasser', 'Softdrinks', 'Saft', 'Wein', 'Spirituosen') GROUP BY category
UNION ALL
SELECT 'stg_stores' AS model, 'region' AS column_name, region AS value, count(*) AS occurrences
FROM stg_stores WHERE region IS NOT NULL AND region NOT IN ('Berlin', 'Brandenburg') GROUP BY region
UNION ALL
SELECT 'stg_stores' AS model, 'store_format' AS column_name, store_format AS value, count(*) AS occurrences
FROM stg_stores WHERE store_format IS NOT NULL AND store_format NOT IN ('Kompakt', 'Standard', 'XL') GROUP BY store_format
UNION ALL
SELECT 'stg_promotions' AS model, 'discount_pct' AS column_name, CASE WHEN CAST(discount_pct AS VARCHAR) LIKE '%.%' THEN regexp_replace(regexp_replace(CAST(discount_pct AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', '') ELSE CAST(discount_pct AS VARCHAR) END AS value, count(*) AS occurrences
FROM stg_promotions WHERE discount_pct IS NOT NULL AND discount_pct NOT IN (10, 15, 20, 25) GROUP BY discount_pct
