WITH g AS (
    SELECT p.ProductSubcategoryKey,
           sum(CAST(l.OrderQuantity AS DOUBLE) * p.ProductPrice) AS revenue,
           sum(CAST(l.OrderQuantity AS DOUBLE) * p.ProductCost) AS cost
    FROM order_lines l JOIN product_catalog p ON l.ProductKey = p.ProductKey
    WHERE l.OrderQuantity IS NOT NULL AND p.ProductPrice IS NOT NULL AND p.ProductCost IS NOT NULL
    GROUP BY p.ProductSubcategoryKey
)
SELECT g.ProductSubcategoryKey, s.SubcategoryName, g.revenue, g.cost, g.revenue - g.cost AS margin,
       CASE WHEN g.revenue <> 0 THEN (g.revenue - g.cost) / g.revenue END AS margin_pct
FROM g LEFT JOIN product_subcategories s ON g.ProductSubcategoryKey = s.ProductSubcategoryKey
