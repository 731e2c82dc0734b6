WITH lv AS (
    SELECT l.*, p.ProductPrice, p.ProductSubcategoryKey,
           CAST(l.OrderQuantity AS DOUBLE) * p.ProductPrice AS value,
           CASE WHEN regexp_full_match(l.OrderDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(l.OrderDate, '%m/%d/%Y') AS DATE) END AS order_day
    FROM order_lines l LEFT JOIN product_catalog p ON l.ProductKey = p.ProductKey
),
as_of AS (SELECT max(order_day) + 1 AS d FROM lv WHERE order_day IS NOT NULL)
SELECT CustomerKey, CAST(date_diff('day', max(order_day), any_value(as_of.d)) AS INTEGER) AS recency_days,
       count(DISTINCT OrderNumber) AS frequency, coalesce(sum(value), 0.0) AS monetary
FROM lv, as_of
WHERE CustomerKey IS NOT NULL AND order_day IS NOT NULL
GROUP BY CustomerKey
