WITH v AS (
    SELECT CASE WHEN regexp_full_match(OrderDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(OrderDate, '%m/%d/%Y') AS DATE) END AS order_day, TerritoryKey, upper(trim(OrderNumber)) AS o FROM order_lines
)
SELECT CAST(year(order_day) AS INTEGER) AS year, CAST(month(order_day) AS INTEGER) AS month, TerritoryKey,
       count(DISTINCT o) AS orders,
       count(DISTINCT CASE WHEN suffix(o, '-S') THEN o END) AS split_orders,
       count(DISTINCT CASE WHEN suffix(o, '-S') THEN o END) / count(DISTINCT o) AS split_share
FROM v WHERE order_day IS NOT NULL GROUP BY ALL
