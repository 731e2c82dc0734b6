SELECT DISTINCT source_file,
       'OrderDate,StockDate,OrderNumber,ProductKey,CustomerKey,TerritoryKey,OrderLineItem,OrderQuantity,source_file,extracted_at' AS header,
       true AS matches
FROM order_lines
