WITH periods AS (
  SELECT ProductKey, ValidFrom AS valid_from, lead(ValidFrom) OVER (PARTITION BY ProductKey ORDER BY ValidFrom) AS valid_to, ListPrice
  FROM (SELECT DISTINCT ProductKey, ValidFrom, ListPrice FROM product_prices)
), lines AS (
  SELECT ProductKey, OrderQuantity, CASE WHEN regexp_full_match(OrderDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(OrderDate, '%m/%d/%Y') AS DATE) END AS day FROM order_lines
), matched AS (
  SELECT l.ProductKey, p.valid_from, p.valid_to, p.ListPrice, 1 AS n, OrderQuantity
  FROM (SELECT * FROM lines WHERE day IS NOT NULL) l LEFT JOIN periods p
    ON p.ProductKey = l.ProductKey AND p.valid_from <= l.day AND (p.valid_to > l.day OR p.valid_to IS NULL)
  UNION ALL SELECT ProductKey, valid_from, valid_to, ListPrice, 0, NULL FROM periods
)
SELECT m.ProductKey, valid_from, valid_to, ListPrice, CAST(sum(n) AS BIGINT) AS lines,
  CAST(coalesce(sum(OrderQuantity), 0) AS BIGINT) AS units,
  coalesce(sum(OrderQuantity * ListPrice), 0.0) AS revenue, coalesce(sum(OrderQuantity * ProductPrice), 0.0) AS list_revenue
FROM matched m LEFT JOIN product_catalog c ON c.ProductKey = m.ProductKey
GROUP BY ALL
