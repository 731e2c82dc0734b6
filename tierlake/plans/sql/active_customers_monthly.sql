WITH v AS (SELECT CustomerKey, CASE WHEN regexp_full_match(OrderDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(OrderDate, '%m/%d/%Y') AS DATE) END AS order_day FROM order_lines)
SELECT CAST(year(order_day) AS INTEGER) AS year, CAST(month(order_day) AS INTEGER) AS month,
       count(DISTINCT CustomerKey) AS customers,
       count(*) FILTER (WHERE CustomerKey IS NULL) AS guest_lines
FROM v WHERE order_day IS NOT NULL GROUP BY ALL
