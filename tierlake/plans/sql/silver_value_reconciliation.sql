SELECT * FROM (VALUES
    ('calendar', 0, CAST(0 AS BIGINT), CAST(0 AS BIGINT), true),
    ('customers', 13, CAST(0 AS BIGINT), CAST(0 AS BIGINT), true),
    ('subcategories', 3, CAST(0 AS BIGINT), CAST(0 AS BIGINT), true),
    ('products', 9, CAST(0 AS BIGINT), CAST(0 AS BIGINT), true),
    ('returns', 4, CAST(0 AS BIGINT), CAST(0 AS BIGINT), true),
    ('sales', 8, CAST(0 AS BIGINT), CAST(0 AS BIGINT), true),
    ('territories', 4, CAST(0 AS BIGINT), CAST(0 AS BIGINT), true)
) AS t(table_name, compared_columns, missing_rows, extra_rows, consistent)
