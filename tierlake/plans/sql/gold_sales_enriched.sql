SELECT l.OrderNumber, l.OrderLineItem, CASE WHEN regexp_full_match(l.OrderDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(l.OrderDate, '%m/%d/%Y') AS DATE) END AS order_date,
       l.ProductKey, p.ProductName, s.SubcategoryName, c.CategoryName,
       l.CustomerKey, n.fullName, l.TerritoryKey, t.Region, t.Country, t.Continent,
       l.OrderQuantity, p.ProductPrice,
       CAST(l.OrderQuantity AS DOUBLE) * p.ProductPrice AS revenue
FROM order_lines l
LEFT JOIN product_catalog p ON l.ProductKey = p.ProductKey
LEFT JOIN product_subcategories s ON p.ProductSubcategoryKey = s.ProductSubcategoryKey
LEFT JOIN product_categories c ON s.ProductCategoryKey = c.ProductCategoryKey
LEFT JOIN sales_territories t ON l.TerritoryKey = t.SalesTerritoryKey
LEFT JOIN (SELECT DISTINCT CustomerKey, concat_ws(' ', Prefix, FirstName, LastName) AS fullName FROM shoppers) n ON l.CustomerKey = n.CustomerKey
