WITH lv AS (
    SELECT l.*, p.ProductPrice, p.ProductSubcategoryKey,
           CAST(l.OrderQuantity AS DOUBLE) * p.ProductPrice AS value,
           CASE WHEN regexp_full_match(l.OrderDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(l.OrderDate, '%m/%d/%Y') AS DATE) END AS order_day
    FROM order_lines l LEFT JOIN product_catalog p ON l.ProductKey = p.ProductKey
),
g AS (
    SELECT CustomerKey, count(DISTINCT OrderNumber) AS orders,
           coalesce(sum(CAST(OrderQuantity AS DECIMAL(10,0)) * CAST(ProductPrice AS DECIMAL(14,4))), 0) AS exact
    FROM lv WHERE CustomerKey IS NOT NULL GROUP BY CustomerKey
),
top AS (SELECT * FROM g ORDER BY exact DESC, CustomerKey LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY top.exact DESC, top.CustomerKey) AS INTEGER) AS rank,
       top.CustomerKey, n.fullName, top.orders, CAST(top.exact AS DOUBLE) AS revenue
FROM top LEFT JOIN (SELECT DISTINCT CustomerKey, concat_ws(' ', Prefix, FirstName, LastName) AS fullName FROM shoppers) n ON top.CustomerKey = n.CustomerKey
