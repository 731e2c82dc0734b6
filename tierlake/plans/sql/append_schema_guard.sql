WITH n AS (SELECT count(*) AS n FROM product_returns)
SELECT 1 AS attempt, 'appended' AS status, n AS rows_after FROM n
UNION ALL SELECT 2, 'appended', 2 * n FROM n
UNION ALL SELECT 3, 'rejected', 2 * n FROM n
