SELECT OrderDate, StockDate, upper(trim(OrderNumber)) AS OrderNumber, ProductKey, CustomerKey, TerritoryKey,
       OrderLineItem, OrderQuantity, source_file, extracted_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY upper(trim(OrderNumber)), OrderLineItem ORDER BY extracted_at) AS rn
    FROM order_lines
)
WHERE rn = 1
