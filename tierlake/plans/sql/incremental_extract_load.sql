SELECT source_file, count(*) AS rows FROM order_lines GROUP BY source_file
