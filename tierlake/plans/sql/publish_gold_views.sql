SELECT CASE t WHEN 'subcategories' THEN 'gold.subcat' ELSE 'gold.' || t END AS view_name, rows
FROM (
    SELECT 'calendar' AS t, count(*) AS rows FROM calendar_days
    UNION ALL SELECT 'customers', count(*) FROM shoppers
    UNION ALL SELECT 'products', count(*) FROM product_catalog
    UNION ALL SELECT 'returns', count(*) FROM product_returns
    UNION ALL SELECT 'sales', count(*) FROM order_lines
    UNION ALL SELECT 'subcategories', count(*) FROM product_subcategories
    UNION ALL SELECT 'territories', count(*) FROM sales_territories
)
