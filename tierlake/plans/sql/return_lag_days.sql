WITH r AS (SELECT *, CASE WHEN regexp_full_match(ReturnDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(ReturnDate, '%m/%d/%Y') AS DATE) END AS return_date FROM product_returns),
s AS (
    SELECT DISTINCT ProductKey, TerritoryKey, CASE WHEN regexp_full_match(OrderDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(OrderDate, '%m/%d/%Y') AS DATE) END AS d FROM order_lines
    WHERE CASE WHEN regexp_full_match(OrderDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(OrderDate, '%m/%d/%Y') AS DATE) END IS NOT NULL
)
SELECT r.return_date, r.TerritoryKey, r.ProductKey, r.ReturnQuantity, s.d AS matched_order_date,
       CAST(date_diff('day', s.d, r.return_date) AS INTEGER) AS lag_days
FROM r ASOF LEFT JOIN s
  ON r.ProductKey = s.ProductKey AND r.TerritoryKey = s.TerritoryKey AND r.return_date >= s.d
