WITH m AS (
    SELECT DISTINCT CustomerKey, date_trunc('month', CASE WHEN regexp_full_match(OrderDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(OrderDate, '%m/%d/%Y') AS DATE) END) AS month_start
    FROM order_lines
    WHERE CustomerKey IS NOT NULL AND CASE WHEN regexp_full_match(OrderDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(OrderDate, '%m/%d/%Y') AS DATE) END IS NOT NULL
),
f AS (SELECT CustomerKey, min(month_start) AS first_month FROM m GROUP BY CustomerKey)
SELECT CAST(year(m.month_start) AS INTEGER) AS year, CAST(month(m.month_start) AS INTEGER) AS month,
       count(*) FILTER (WHERE m.month_start = f.first_month) AS new_customers,
       count(*) FILTER (WHERE m.month_start > f.first_month) AS returning_customers
FROM m JOIN f ON m.CustomerKey = f.CustomerKey
GROUP BY ALL
