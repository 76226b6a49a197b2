SELECT _source_file AS source_file, count(*) AS row_count FROM raw_pos_sales
GROUP BY _source_file ORDER BY source_file COLLATE C LIMIT 5
