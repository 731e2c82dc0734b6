WITH u AS (
    SELECT s.ProductCategoryKey, f.OrderQuantity AS sold, NULL::INTEGER AS ret
    FROM order_lines f LEFT JOIN product_catalog p ON f.ProductKey = p.ProductKey
    LEFT JOIN product_subcategories s ON p.ProductSubcategoryKey = s.ProductSubcategoryKey
    UNION ALL
    SELECT s.ProductCategoryKey, NULL::INTEGER AS sold, f.ReturnQuantity AS ret
    FROM product_returns f LEFT JOIN product_catalog p ON f.ProductKey = p.ProductKey
    LEFT JOIN product_subcategories s ON p.ProductSubcategoryKey = s.ProductSubcategoryKey
),
g AS (
    SELECT ProductCategoryKey, CAST(coalesce(sum(sold), 0) AS BIGINT) AS units_sold,
           CAST(coalesce(sum(ret), 0) AS BIGINT) AS units_returned
    FROM u GROUP BY ProductCategoryKey
)
SELECT g.ProductCategoryKey, c.CategoryName, g.units_sold, g.units_returned,
       CASE WHEN g.units_sold <> 0 THEN g.units_returned / g.units_sold END AS return_rate
FROM g LEFT JOIN product_categories c ON g.ProductCategoryKey = c.ProductCategoryKey
