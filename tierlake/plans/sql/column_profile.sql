SELECT 'order_lines' AS table_name, 'OrderDate' AS column_name, count(*) AS rows, count(*) - count(OrderDate) AS nulls, count(DISTINCT OrderDate) AS distinct_values FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'StockDate' AS column_name, count(*) AS rows, count(*) - count(StockDate) AS nulls, count(DISTINCT StockDate) AS distinct_values FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'OrderNumber' AS column_name, count(*) AS rows, count(*) - count(OrderNumber) AS nulls, count(DISTINCT OrderNumber) AS distinct_values FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'ProductKey' AS column_name, count(*) AS rows, count(*) - count(ProductKey) AS nulls, count(DISTINCT ProductKey) AS distinct_values FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'CustomerKey' AS column_name, count(*) AS rows, count(*) - count(CustomerKey) AS nulls, count(DISTINCT CustomerKey) AS distinct_values FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'TerritoryKey' AS column_name, count(*) AS rows, count(*) - count(TerritoryKey) AS nulls, count(DISTINCT TerritoryKey) AS distinct_values FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'OrderLineItem' AS column_name, count(*) AS rows, count(*) - count(OrderLineItem) AS nulls, count(DISTINCT OrderLineItem) AS distinct_values FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'OrderQuantity' AS column_name, count(*) AS rows, count(*) - count(OrderQuantity) AS nulls, count(DISTINCT OrderQuantity) AS distinct_values FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'source_file' AS column_name, count(*) AS rows, count(*) - count(source_file) AS nulls, count(DISTINCT source_file) AS distinct_values FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'extracted_at' AS column_name, count(*) AS rows, count(*) - count(extracted_at) AS nulls, count(DISTINCT extracted_at) AS distinct_values FROM order_lines
UNION ALL
SELECT 'shoppers' AS table_name, 'CustomerKey' AS column_name, count(*) AS rows, count(*) - count(CustomerKey) AS nulls, count(DISTINCT CustomerKey) AS distinct_values FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'Prefix' AS column_name, count(*) AS rows, count(*) - count(Prefix) AS nulls, count(DISTINCT Prefix) AS distinct_values FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'FirstName' AS column_name, count(*) AS rows, count(*) - count(FirstName) AS nulls, count(DISTINCT FirstName) AS distinct_values FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'LastName' AS column_name, count(*) AS rows, count(*) - count(LastName) AS nulls, count(DISTINCT LastName) AS distinct_values FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'BirthDate' AS column_name, count(*) AS rows, count(*) - count(BirthDate) AS nulls, count(DISTINCT BirthDate) AS distinct_values FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'MaritalStatus' AS column_name, count(*) AS rows, count(*) - count(MaritalStatus) AS nulls, count(DISTINCT MaritalStatus) AS distinct_values FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'Gender' AS column_name, count(*) AS rows, count(*) - count(Gender) AS nulls, count(DISTINCT Gender) AS distinct_values FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'EmailAddress' AS column_name, count(*) AS rows, count(*) - count(EmailAddress) AS nulls, count(DISTINCT EmailAddress) AS distinct_values FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'AnnualIncome' AS column_name, count(*) AS rows, count(*) - count(AnnualIncome) AS nulls, count(DISTINCT AnnualIncome) AS distinct_values FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'TotalChildren' AS column_name, count(*) AS rows, count(*) - count(TotalChildren) AS nulls, count(DISTINCT TotalChildren) AS distinct_values FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'EducationLevel' AS column_name, count(*) AS rows, count(*) - count(EducationLevel) AS nulls, count(DISTINCT EducationLevel) AS distinct_values FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'Occupation' AS column_name, count(*) AS rows, count(*) - count(Occupation) AS nulls, count(DISTINCT Occupation) AS distinct_values FROM shoppers
UNION ALL
SELECT 'shoppers' AS table_name, 'HomeOwner' AS column_name, count(*) AS rows, count(*) - count(HomeOwner) AS nulls, count(DISTINCT HomeOwner) AS distinct_values FROM shoppers
UNION ALL
SELECT 'product_returns' AS table_name, 'ReturnDate' AS column_name, count(*) AS rows, count(*) - count(ReturnDate) AS nulls, count(DISTINCT ReturnDate) AS distinct_values FROM product_returns
UNION ALL
SELECT 'product_returns' AS table_name, 'TerritoryKey' AS column_name, count(*) AS rows, count(*) - count(TerritoryKey) AS nulls, count(DISTINCT TerritoryKey) AS distinct_values FROM product_returns
UNION ALL
SELECT 'product_returns' AS table_name, 'ProductKey' AS column_name, count(*) AS rows, count(*) - count(ProductKey) AS nulls, count(DISTINCT ProductKey) AS distinct_values FROM product_returns
UNION ALL
SELECT 'product_returns' AS table_name, 'ReturnQuantity' AS column_name, count(*) AS rows, count(*) - count(ReturnQuantity) AS nulls, count(DISTINCT ReturnQuantity) AS distinct_values FROM product_returns
UNION ALL
SELECT 'product_catalog' AS table_name, 'ProductKey' AS column_name, count(*) AS rows, count(*) - count(ProductKey) AS nulls, count(DISTINCT ProductKey) AS distinct_values FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'ProductSubcategoryKey' AS column_name, count(*) AS rows, count(*) - count(ProductSubcategoryKey) AS nulls, count(DISTINCT ProductSubcategoryKey) AS distinct_values FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'ProductSKU' AS column_name, count(*) AS rows, count(*) - count(ProductSKU) AS nulls, count(DISTINCT ProductSKU) AS distinct_values FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'ProductName' AS column_name, count(*) AS rows, count(*) - count(ProductName) AS nulls, count(DISTINCT ProductName) AS distinct_values FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'ModelName' AS column_name, count(*) AS rows, count(*) - count(ModelName) AS nulls, count(DISTINCT ModelName) AS distinct_values FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'ProductDescription' AS column_name, count(*) AS rows, count(*) - count(ProductDescription) AS nulls, count(DISTINCT ProductDescription) AS distinct_values FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'ProductColor' AS column_name, count(*) AS rows, count(*) - count(ProductColor) AS nulls, count(DISTINCT ProductColor) AS distinct_values FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'ProductSize' AS column_name, count(*) AS rows, count(*) - count(ProductSize) AS nulls, count(DISTINCT ProductSize) AS distinct_values FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'ProductStyle' AS column_name, count(*) AS rows, count(*) - count(ProductStyle) AS nulls, count(DISTINCT ProductStyle) AS distinct_values FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'ProductCost' AS column_name, count(*) AS rows, count(*) - count(ProductCost) AS nulls, count(DISTINCT ProductCost) AS distinct_values FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'ProductPrice' AS column_name, count(*) AS rows, count(*) - count(ProductPrice) AS nulls, count(DISTINCT ProductPrice) AS distinct_values FROM product_catalog
UNION ALL
SELECT 'product_subcategories' AS table_name, 'ProductSubcategoryKey' AS column_name, count(*) AS rows, count(*) - count(ProductSubcategoryKey) AS nulls, count(DISTINCT ProductSubcategoryKey) AS distinct_values FROM product_subcategories
UNION ALL
SELECT 'product_subcategories' AS table_name, 'SubcategoryName' AS column_name, count(*) AS rows, count(*) - count(SubcategoryName) AS nulls, count(DISTINCT SubcategoryName) AS distinct_values FROM product_subcategories
UNION ALL
SELECT 'product_subcategories' AS table_name, 'ProductCategoryKey' AS column_name, count(*) AS rows, count(*) - count(ProductCategoryKey) AS nulls, count(DISTINCT ProductCategoryKey) AS distinct_values FROM product_subcategories
UNION ALL
SELECT 'product_categories' AS table_name, 'ProductCategoryKey' AS column_name, count(*) AS rows, count(*) - count(ProductCategoryKey) AS nulls, count(DISTINCT ProductCategoryKey) AS distinct_values FROM product_categories
UNION ALL
SELECT 'product_categories' AS table_name, 'CategoryName' AS column_name, count(*) AS rows, count(*) - count(CategoryName) AS nulls, count(DISTINCT CategoryName) AS distinct_values FROM product_categories
UNION ALL
SELECT 'sales_territories' AS table_name, 'SalesTerritoryKey' AS column_name, count(*) AS rows, count(*) - count(SalesTerritoryKey) AS nulls, count(DISTINCT SalesTerritoryKey) AS distinct_values FROM sales_territories
UNION ALL
SELECT 'sales_territories' AS table_name, 'Region' AS column_name, count(*) AS rows, count(*) - count(Region) AS nulls, count(DISTINCT Region) AS distinct_values FROM sales_territories
UNION ALL
SELECT 'sales_territories' AS table_name, 'Country' AS column_name, count(*) AS rows, count(*) - count(Country) AS nulls, count(DISTINCT Country) AS distinct_values FROM sales_territories
UNION ALL
SELECT 'sales_territories' AS table_name, 'Continent' AS column_name, count(*) AS rows, count(*) - count(Continent) AS nulls, count(DISTINCT Continent) AS distinct_values FROM sales_territories
UNION ALL
SELECT 'calendar_days' AS table_name, 'Date' AS column_name, count(*) AS rows, count(*) - count(Date) AS nulls, count(DISTINCT Date) AS distinct_values FROM calendar_days
UNION ALL
SELECT 'ingest_manifest' AS table_name, 'p_rel_url' AS column_name, count(*) AS rows, count(*) - count(p_rel_url) AS nulls, count(DISTINCT p_rel_url) AS distinct_values FROM ingest_manifest
UNION ALL
SELECT 'ingest_manifest' AS table_name, 'p_sink_folder' AS column_name, count(*) AS rows, count(*) - count(p_sink_folder) AS nulls, count(DISTINCT p_sink_folder) AS distinct_values FROM ingest_manifest
UNION ALL
SELECT 'ingest_manifest' AS table_name, 'p_sink_file' AS column_name, count(*) AS rows, count(*) - count(p_sink_file) AS nulls, count(DISTINCT p_sink_file) AS distinct_values FROM ingest_manifest
