WITH lv AS (
    SELECT l.*, p.ProductPrice, p.ProductSubcategoryKey,
           CAST(l.OrderQuantity AS DOUBLE) * p.ProductPrice AS value,
           CASE WHEN regexp_full_match(l.OrderDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(l.OrderDate, '%m/%d/%Y') AS DATE) END AS order_day
    FROM order_lines l LEFT JOIN product_catalog p ON l.ProductKey = p.ProductKey
),
per AS (
    SELECT CustomerKey, min(order_day) AS first_order, max(order_day) AS last_order,
           count(DISTINCT OrderNumber) AS orders, count(*) AS lines,
           sum(OrderQuantity) AS units, sum(value) AS revenue
    FROM lv WHERE CustomerKey IS NOT NULL GROUP BY CustomerKey
)
SELECT k.CustomerKey, per.first_order, per.last_order,
       coalesce(per.orders, 0) AS orders, coalesce(per.lines, 0) AS lines,
       CAST(coalesce(per.units, 0) AS BIGINT) AS units, coalesce(per.revenue, 0.0) AS revenue
FROM (SELECT DISTINCT CustomerKey FROM shoppers) k LEFT JOIN per ON k.CustomerKey = per.CustomerKey
