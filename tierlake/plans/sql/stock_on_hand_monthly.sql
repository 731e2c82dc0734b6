WITH lines AS (
  SELECT ProductKey, OrderQuantity, CASE WHEN regexp_full_match(OrderDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(OrderDate, '%m/%d/%Y') AS DATE) END AS day, CASE WHEN regexp_full_match(StockDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(StockDate, '%m/%d/%Y') AS DATE) END AS stocked
  FROM order_lines
), ends AS (
  SELECT last_day(CAST(m AS DATE)) AS month_end
  FROM (SELECT unnest(generate_series(min(stocked)::TIMESTAMP, max(day)::TIMESTAMP + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS m FROM lines)
)
SELECT month_end, l.ProductKey, count(*) AS lines, CAST(coalesce(sum(OrderQuantity), 0) AS BIGINT) AS units,
  coalesce(sum(OrderQuantity * ProductCost), 0.0) AS stock_cost
FROM lines l JOIN ends ON stocked <= month_end AND day > month_end
LEFT JOIN product_catalog c ON c.ProductKey = l.ProductKey
GROUP BY month_end, l.ProductKey
