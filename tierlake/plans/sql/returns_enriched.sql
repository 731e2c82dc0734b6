SELECT CASE WHEN regexp_full_match(r.ReturnDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(r.ReturnDate, '%m/%d/%Y') AS DATE) END AS return_date, r.ProductKey, p.ProductName, s.SubcategoryName,
       c.CategoryName, r.TerritoryKey, t.Region, t.Country, t.Continent, r.ReturnQuantity,
       CAST(r.ReturnQuantity AS DOUBLE) * p.ProductPrice AS returned_value
FROM product_returns r
LEFT JOIN product_catalog p ON r.ProductKey = p.ProductKey
LEFT JOIN product_subcategories s ON p.ProductSubcategoryKey = s.ProductSubcategoryKey
LEFT JOIN product_categories c ON s.ProductCategoryKey = c.ProductCategoryKey
LEFT JOIN sales_territories t ON r.TerritoryKey = t.SalesTerritoryKey
