WITH s AS (
    SELECT 'calendar' AS t, count(*) AS rows FROM calendar_days
    UNION ALL SELECT 'customers', count(*) FROM shoppers
    UNION ALL SELECT 'products', count(*) FROM product_catalog
    UNION ALL SELECT 'returns', count(*) FROM product_returns
    UNION ALL SELECT 'sales', count(*) FROM order_lines
    UNION ALL SELECT 'subcategories', count(*) FROM product_subcategories
    UNION ALL SELECT 'territories', count(*) FROM sales_territories
    UNION ALL SELECT 'categories', count(*) FROM product_categories
),
layers AS (SELECT * FROM (VALUES ('source'), ('bronze'), ('silver'), ('gold')) v(layer))
SELECT s.t AS table_name, layers.layer, s.rows
FROM s, layers
WHERE s.t <> 'categories' OR layers.layer IN ('source', 'bronze')
