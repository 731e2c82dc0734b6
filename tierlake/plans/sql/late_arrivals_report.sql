WITH v AS (
    SELECT source_file, CAST(regexp_extract(source_file, '([0-9]{4})', 1) AS INTEGER) AS extract_year,
           CAST(year(CASE WHEN regexp_full_match(OrderDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(OrderDate, '%m/%d/%Y') AS DATE) END) AS INTEGER) AS order_year, extracted_at
    FROM order_lines
)
SELECT source_file, order_year, count(*) AS rows, min(extracted_at) AS first_arrival, max(extracted_at) AS last_arrival
FROM v WHERE order_year <> extract_year GROUP BY ALL
