WITH v AS (SELECT *, CASE WHEN regexp_full_match(ReturnDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(ReturnDate, '%m/%d/%Y') AS DATE) END AS order_day FROM product_returns)
SELECT CAST(year(order_day) AS INTEGER) AS year, CAST(month(order_day) AS INTEGER) AS month, TerritoryKey, count(*) AS returns,
       CAST(coalesce(sum(ReturnQuantity), 0) AS BIGINT) AS units
FROM v WHERE order_day IS NOT NULL GROUP BY ALL
