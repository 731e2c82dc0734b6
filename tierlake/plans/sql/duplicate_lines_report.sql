SELECT OrderNumber, OrderLineItem, count(*) AS copies, count(DISTINCT source_file) AS extracts,
       count(DISTINCT (OrderDate, StockDate, OrderNumber, ProductKey, CustomerKey, TerritoryKey,
                       OrderLineItem, OrderQuantity, source_file, extracted_at)) = 1 AS identical
FROM order_lines
GROUP BY OrderNumber, OrderLineItem
HAVING count(*) >= 2
