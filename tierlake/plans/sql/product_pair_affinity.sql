WITH b AS (SELECT DISTINCT OrderNumber, ProductKey FROM order_lines),
total AS (SELECT count(DISTINCT OrderNumber) AS n FROM order_lines),
p AS (
    SELECT x.ProductKey AS product_a, y.ProductKey AS product_b, count(*) AS pair_orders
    FROM b x JOIN b y ON x.OrderNumber = y.OrderNumber AND x.ProductKey < y.ProductKey
    GROUP BY ALL
)
SELECT product_a, product_b, pair_orders, pair_orders / total.n AS support
FROM p, total WHERE pair_orders >= 10
