SELECT OrderDate, CAST(CASE WHEN regexp_full_match(StockDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(StockDate, '%m/%d/%Y') AS DATE) END AS TIMESTAMP) AS StockDate, replace(OrderNumber, 'S', 'T') AS OrderNumber,
       ProductKey, CustomerKey, TerritoryKey, OrderLineItem, OrderQuantity, source_file, extracted_at,
       OrderLineItem * OrderQuantity AS multiply,
       CAST(year(CASE WHEN regexp_full_match(OrderDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(OrderDate, '%m/%d/%Y') AS DATE) END) AS INTEGER) AS order_year
FROM order_lines
