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
)
SELECT CategoryName,
       sum(CASE WHEN year(order_day) = 2021 THEN value END) AS rev_2021,
       sum(CASE WHEN year(order_day) = 2022 THEN value END) AS rev_2022,
       sum(CASE WHEN year(order_day) = 2023 THEN value END) AS rev_2023
FROM lvc
GROUP BY CategoryName
