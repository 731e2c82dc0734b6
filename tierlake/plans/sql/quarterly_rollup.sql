WITH lv AS (
    SELECT l.*, p.ProductPrice, p.ProductSubcategoryKey,
           CAST(l.OrderQuantity AS DOUBLE) * p.ProductPrice AS value,
           CASE WHEN regexp_full_match(l.OrderDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(l.OrderDate, '%m/%d/%Y') AS DATE) END AS order_day
    FROM order_lines l LEFT JOIN product_catalog p ON l.ProductKey = p.ProductKey
),
v AS (SELECT CAST(year(order_day) AS INTEGER) AS y, CAST(quarter(order_day) AS INTEGER) AS qt, CAST(month(order_day) AS INTEGER) AS m, OrderQuantity, value
      FROM lv WHERE order_day IS NOT NULL)
SELECT y AS year, qt AS quarter, m AS month,
       CAST(GROUPING(y) + GROUPING(qt) + GROUPING(m) AS INTEGER) AS level,
       CAST(sum(OrderQuantity) AS BIGINT) AS units,
       sum(value) AS revenue
FROM v
GROUP BY ROLLUP (y, qt, m)
