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
y AS (
    SELECT ProductCategoryKey, CAST(year(order_day) AS INTEGER) AS year, sum(value) AS revenue
    FROM lvc WHERE order_day IS NOT NULL GROUP BY ALL
)
SELECT y.ProductCategoryKey, y.year, y.revenue, p.revenue AS prior_revenue,
       CASE WHEN p.revenue IS NOT NULL AND p.revenue <> 0 THEN (y.revenue - p.revenue) / p.revenue END AS yoy_growth
FROM y LEFT JOIN y p ON p.ProductCategoryKey IS NOT DISTINCT FROM y.ProductCategoryKey AND p.year = y.year - 1
