WITH lv AS (
    SELECT l.*, p.ProductPrice, p.ProductSubcategoryKey,
           CAST(l.OrderQuantity AS DOUBLE) * p.ProductPrice AS value,
           CASE WHEN regexp_full_match(l.OrderDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(l.OrderDate, '%m/%d/%Y') AS DATE) END AS order_day
    FROM order_lines l LEFT JOIN product_catalog p ON l.ProductKey = p.ProductKey
)
SELECT OrderNumber,
       CASE WHEN regexp_full_match(min(OrderDate), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(min(OrderDate), '%m/%d/%Y') AS DATE) END AS order_date,
       min(CustomerKey) AS CustomerKey,
       min(TerritoryKey) AS TerritoryKey,
       count(*) AS lines,
       count(DISTINCT OrderLineItem) AS line_items,
       CAST(coalesce(sum(OrderQuantity), 0) AS BIGINT) AS units,
       coalesce(sum(value), 0.0) AS revenue
FROM lv
GROUP BY OrderNumber
