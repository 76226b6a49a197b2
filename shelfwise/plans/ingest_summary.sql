WITH landing AS (
    SELECT path, length,
           CASE
               WHEN path LIKE 'landing/sales/%' AND path LIKE '%.csv' THEN
                   CASE WHEN regexp_matches(path, '^landing/sales/(.*/)?pos_sales_([0-9]{4})_(0[1-9]|1[0-2])\.csv$')
                        THEN 'raw/sales/' || regexp_extract(path, '^landing/sales/(.*/)?pos_sales_([0-9]{4})_(0[1-9]|1[0-2])\.csv$', 1)
                             || 'year=' || regexp_extract(path, '^landing/sales/(.*/)?pos_sales_([0-9]{4})_(0[1-9]|1[0-2])\.csv$', 2)
                             || '/month=' || regexp_extract(path, '^landing/sales/(.*/)?pos_sales_([0-9]{4})_(0[1-9]|1[0-2])\.csv$', 3)
                             || '/pos_sales_' || regexp_extract(path, '^landing/sales/(.*/)?pos_sales_([0-9]{4})_(0[1-9]|1[0-2])\.csv$', 2)
                             || '_' || regexp_extract(path, '^landing/sales/(.*/)?pos_sales_([0-9]{4})_(0[1-9]|1[0-2])\.csv$', 3)
                             || '.parquet' END
               WHEN path LIKE '%.csv' THEN 'raw/' || regexp_replace(substr(path, 9), '\.csv$', '.parquet')
               WHEN path LIKE '%.json' THEN 'raw/' || substr(path, 9)
           END AS target
    FROM file_listing WHERE container = 'landing'
)
, flagged AS (
    SELECT split_part(path, '/', 2) AS folder, length,
           target IS NULL OR NOT EXISTS (SELECT 1 FROM file_listing r WHERE r.container = 'raw' AND r.path = l.target) AS pending
    FROM landing l
)
SELECT folder, count(*) FILTER (WHERE pending) AS files_new, count(*) FILTER (WHERE NOT pending) AS files_skipped,
       CAST(coalesce(sum(length) FILTER (WHERE pending), 0) AS BIGINT) AS bytes_new
FROM flagged GROUP BY folder
