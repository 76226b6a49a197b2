WITH {staging},
eans AS (SELECT DISTINCT ean FROM stg_competitor_prices WHERE ean IS NOT NULL)
SELECT p.category, count(*) AS products, count(e.ean) AS covered,
       CAST(count(e.ean) AS DOUBLE) / count(*) AS coverage
FROM product_rows p LEFT JOIN eans e ON e.ean = p.ean
GROUP BY p.category
