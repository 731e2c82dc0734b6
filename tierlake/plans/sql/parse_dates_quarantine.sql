SELECT OrderDate, StockDate, OrderNumber, ProductKey, CustomerKey, TerritoryKey, OrderLineItem, OrderQuantity, source_file, extracted_at, 'invalid StockDate' AS reason
FROM order_lines
WHERE StockDate IS NOT NULL AND CASE WHEN regexp_full_match(StockDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(StockDate, '%m/%d/%Y') AS DATE) END IS NULL
