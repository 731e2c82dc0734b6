WITH n AS (
    SELECT 'product_categories.csv' AS seg, count(*) AS rows FROM product_categories
    UNION ALL SELECT 'calendar_days.csv', count(*) FROM calendar_days
    UNION ALL SELECT 'shoppers.csv', count(*) FROM shoppers
    UNION ALL SELECT 'product_subcategories.csv', count(*) FROM product_subcategories
    UNION ALL SELECT 'product_catalog.csv', count(*) FROM product_catalog
    UNION ALL SELECT 'product_returns.csv', count(*) FROM product_returns
    UNION ALL SELECT 'sales_territories.csv', count(*) FROM sales_territories
    UNION ALL SELECT source_file, count(*) FROM order_lines GROUP BY source_file
)
SELECT m.p_sink_folder, m.p_sink_file, n.rows
FROM ingest_manifest m JOIN n ON regexp_extract(m.p_rel_url, '[^/]+$') = n.seg
