WITH lv AS (
    SELECT l.*, p.ProductPrice, p.ProductSubcategoryKey,
           CAST(l.OrderQuantity AS DOUBLE) * p.ProductPrice AS value,
           CASE WHEN regexp_full_match(l.OrderDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(l.OrderDate, '%m/%d/%Y') AS DATE) END AS order_day
    FROM order_lines l LEFT JOIN product_catalog p ON l.ProductKey = p.ProductKey
),
lvc AS (
    SELECT lv.*, s.ProductCategoryKey, s.SubcategoryName, c.CategoryName
    FROM lv
    LEFT JOIN product_subcategories s ON lv.ProductSubcategoryKey = s.ProductSubcategoryKey
    LEFT JOIN product_categories c ON s.ProductCategoryKey = c.ProductCategoryKey
),
v AS (SELECT lvc.CategoryName AS category, t.Continent AS continent, value
      FROM lvc LEFT JOIN sales_territories t ON lvc.TerritoryKey = t.SalesTerritoryKey)
SELECT category, continent,
       CAST(GROUPING(category) AS INTEGER) AS g_category,
       CAST(GROUPING(continent) AS INTEGER) AS g_continent,
       count(*) AS lines,
       sum(value) AS revenue
FROM v
GROUP BY CUBE (category, continent)
