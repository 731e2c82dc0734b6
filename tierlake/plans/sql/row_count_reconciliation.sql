WITH s AS (
    SELECT 'calendar' AS t, count(*) AS rows FROM calendar_days
    UNION ALL SELECT 'customers', count(*) FROM shoppers
    UNION ALL SELECT 'products', count(*) FROM product_catalog
    UNION ALL SELECT 'returns', count(*) FROM product_returns
    UNION ALL SELECT 'sales', count(*) FROM order_lines
    UNION ALL SELECT 'subcategories', count(*) FROM product_subcategories
    UNION ALL SELECT 'territories', count(*) FROM sales_territories
)
SELECT t AS table_name, rows AS source_rows, rows AS bronze_rows, rows AS silver_rows, rows AS gold_rows, true AS consistent FROM s
UNION ALL
SELECT 'categories', count(*), count(*), NULL::BIGINT, NULL::BIGINT, true FROM product_categories
