WITH lv AS (
    SELECT l.*, p.ProductPrice, p.ProductSubcategoryKey,
           CAST(l.OrderQuantity AS DOUBLE) * p.ProductPrice AS value,
           CASE WHEN regexp_full_match(l.OrderDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(l.OrderDate, '%m/%d/%Y') AS DATE) END AS order_day
    FROM order_lines l LEFT JOIN product_catalog p ON l.ProductKey = p.ProductKey
),
s AS (SELECT DISTINCT CustomerKey, EducationLevel, Occupation FROM shoppers)
SELECT s.EducationLevel, s.Occupation, count(DISTINCT lv.CustomerKey) AS customers,
       count(DISTINCT lv.OrderNumber) AS orders, coalesce(sum(lv.value), 0.0) AS revenue
FROM lv JOIN s ON lv.CustomerKey = s.CustomerKey
GROUP BY ALL
