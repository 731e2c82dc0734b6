WITH lines AS (
  SELECT *, upper(trim(OrderNumber)) AS number, CASE WHEN regexp_full_match(OrderDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(OrderDate, '%m/%d/%Y') AS DATE) END AS day, CASE WHEN regexp_full_match(StockDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(StockDate, '%m/%d/%Y') AS DATE) END AS stocked
  FROM order_lines
)
SELECT CAST(year(day) AS INT) AS year, CAST(month(day) AS INT) AS month, TerritoryKey,
  count(stocked) AS lag_lines, avg(day - stocked) AS avg_lag_days, CAST(max(day - stocked) AS INT) AS max_lag_days,
  count(DISTINCT number) AS orders, count(DISTINCT number) FILTER (number LIKE '%-S') AS split_orders,
  count(DISTINCT number) FILTER (number LIKE '%-S') / count(DISTINCT number) AS split_share
FROM lines WHERE day IS NOT NULL
GROUP BY ALL
