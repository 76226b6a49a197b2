WITH loads AS (
    SELECT _source_file AS source_file, _loaded_at AS loaded_at, count(*) AS row_count
    FROM raw_pos_sales GROUP BY ALL
)
SELECT source_file, loaded_at, row_count,
       CAST(row_number() OVER (PARTITION BY source_file ORDER BY loaded_at) AS INTEGER) AS load_number
FROM loads
WHERE source_file IN (SELECT source_file FROM loads GROUP BY source_file HAVING count(*) > 1)
