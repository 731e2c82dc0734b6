SELECT ProductKey, ProductSubcategoryKey, split_part(ProductSKU, '-', 1) AS ProductSKU,
       split_part(ProductName, ' ', 1) AS ProductName, ModelName, ProductDescription, ProductColor,
       ProductSize, ProductStyle, ProductCost, ProductPrice
FROM product_catalog
