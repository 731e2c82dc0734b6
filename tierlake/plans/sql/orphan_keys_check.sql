SELECT 'order_lines' AS table_name, 'ProductKey' AS column_name,
       count(*) FILTER (WHERE f.ProductKey IS NOT NULL AND f.ProductKey NOT IN (SELECT ProductKey FROM product_catalog WHERE ProductKey IS NOT NULL)) AS orphan_rows,
       count(DISTINCT f.ProductKey) FILTER (WHERE f.ProductKey IS NOT NULL AND f.ProductKey NOT IN (SELECT ProductKey FROM product_catalog WHERE ProductKey IS NOT NULL)) AS orphan_keys,
       count(*) FILTER (WHERE f.ProductKey IS NULL) AS null_rows
FROM order_lines f
UNION ALL
SELECT 'product_returns' AS table_name, 'ProductKey' AS column_name,
       count(*) FILTER (WHERE f.ProductKey IS NOT NULL AND f.ProductKey NOT IN (SELECT ProductKey FROM product_catalog WHERE ProductKey IS NOT NULL)) AS orphan_rows,
       count(DISTINCT f.ProductKey) FILTER (WHERE f.ProductKey IS NOT NULL AND f.ProductKey NOT IN (SELECT ProductKey FROM product_catalog WHERE ProductKey IS NOT NULL)) AS orphan_keys,
       count(*) FILTER (WHERE f.ProductKey IS NULL) AS null_rows
FROM product_returns f
UNION ALL
SELECT 'order_lines' AS table_name, 'CustomerKey' AS column_name,
       count(*) FILTER (WHERE f.CustomerKey IS NOT NULL AND f.CustomerKey NOT IN (SELECT CustomerKey FROM shoppers WHERE CustomerKey IS NOT NULL)) AS orphan_rows,
       count(DISTINCT f.CustomerKey) FILTER (WHERE f.CustomerKey IS NOT NULL AND f.CustomerKey NOT IN (SELECT CustomerKey FROM shoppers WHERE CustomerKey IS NOT NULL)) AS orphan_keys,
       count(*) FILTER (WHERE f.CustomerKey IS NULL) AS null_rows
FROM order_lines f
UNION ALL
SELECT 'order_lines' AS table_name, 'TerritoryKey' AS column_name,
       count(*) FILTER (WHERE f.TerritoryKey IS NOT NULL AND f.TerritoryKey NOT IN (SELECT SalesTerritoryKey FROM sales_territories WHERE SalesTerritoryKey IS NOT NULL)) AS orphan_rows,
       count(DISTINCT f.TerritoryKey) FILTER (WHERE f.TerritoryKey IS NOT NULL AND f.TerritoryKey NOT IN (SELECT SalesTerritoryKey FROM sales_territories WHERE SalesTerritoryKey IS NOT NULL)) AS orphan_keys,
       count(*) FILTER (WHERE f.TerritoryKey IS NULL) AS null_rows
FROM order_lines f
UNION ALL
SELECT 'product_returns' AS table_name, 'TerritoryKey' AS column_name,
       count(*) FILTER (WHERE f.TerritoryKey IS NOT NULL AND f.TerritoryKey NOT IN (SELECT SalesTerritoryKey FROM sales_territories WHERE SalesTerritoryKey IS NOT NULL)) AS orphan_rows,
       count(DISTINCT f.TerritoryKey) FILTER (WHERE f.TerritoryKey IS NOT NULL AND f.TerritoryKey NOT IN (SELECT SalesTerritoryKey FROM sales_territories WHERE SalesTerritoryKey IS NOT NULL)) AS orphan_keys,
       count(*) FILTER (WHERE f.TerritoryKey IS NULL) AS null_rows
FROM product_returns f
UNION ALL
SELECT 'product_catalog' AS table_name, 'ProductSubcategoryKey' AS column_name,
       count(*) FILTER (WHERE f.ProductSubcategoryKey IS NOT NULL AND f.ProductSubcategoryKey NOT IN (SELECT ProductSubcategoryKey FROM product_subcategories WHERE ProductSubcategoryKey IS NOT NULL)) AS orphan_rows,
       count(DISTINCT f.ProductSubcategoryKey) FILTER (WHERE f.ProductSubcategoryKey IS NOT NULL AND f.ProductSubcategoryKey NOT IN (SELECT ProductSubcategoryKey FROM product_subcategories WHERE ProductSubcategoryKey IS NOT NULL)) AS orphan_keys,
       count(*) FILTER (WHERE f.ProductSubcategoryKey IS NULL) AS null_rows
FROM product_catalog f
UNION ALL
SELECT 'product_subcategories' AS table_name, 'ProductCategoryKey' AS column_name,
       count(*) FILTER (WHERE f.ProductCategoryKey IS NOT NULL AND f.ProductCategoryKey NOT IN (SELECT ProductCategoryKey FROM product_categories WHERE ProductCategoryKey IS NOT NULL)) AS orphan_rows,
       count(DISTINCT f.ProductCategoryKey) FILTER (WHERE f.ProductCategoryKey IS NOT NULL AND f.ProductCategoryKey NOT IN (SELECT ProductCategoryKey FROM product_categories WHERE ProductCategoryKey IS NOT NULL)) AS orphan_keys,
       count(*) FILTER (WHERE f.ProductCategoryKey IS NULL) AS null_rows
FROM product_subcategories f
