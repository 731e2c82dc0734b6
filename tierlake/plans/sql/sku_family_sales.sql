SELECT split_part(p.ProductSKU, '-', 1) AS sku_family,
       count(DISTINCT l.ProductKey) AS products,
       CAST(sum(l.OrderQuantity) AS BIGINT) AS units,
       sum(CAST(l.OrderQuantity AS DOUBLE) * p.ProductPrice) AS revenue
FROM order_lines l JOIN product_catalog p ON l.ProductKey = p.ProductKey
GROUP BY ALL
