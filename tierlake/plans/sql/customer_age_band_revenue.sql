WITH lv AS (
    SELECT l.*, p.ProductPrice, p.ProductSubcategoryKey,
           CAST(l.OrderQuantity AS DOUBLE) * p.ProductPrice AS value,
           CASE WHEN regexp_full_match(l.OrderDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(l.OrderDate, '%m/%d/%Y') AS DATE) END AS order_day
    FROM order_lines l LEFT JOIN product_catalog p ON l.ProductKey = p.ProductKey
),
p AS (SELECT DISTINCT CustomerKey, CASE WHEN regexp_full_match(BirthDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(BirthDate, '%m/%d/%Y') AS DATE) END AS birth FROM shoppers),
j AS (
    SELECT lv.CustomerKey, lv.value,
           year(lv.order_day) - year(p.birth)
             - CASE WHEN month(lv.order_day) < month(p.birth)
                      OR (month(lv.order_day) = month(p.birth) AND day(lv.order_day) < day(p.birth))
                    THEN 1 ELSE 0 END AS age
    FROM lv JOIN p ON lv.CustomerKey = p.CustomerKey
    WHERE lv.order_day IS NOT NULL AND p.birth IS NOT NULL
)
SELECT CAST(floor(age / 10) * 10 AS INTEGER) AS age_band, count(DISTINCT CustomerKey) AS customers,
       count(*) AS lines, coalesce(sum(value), 0.0) AS revenue
FROM j GROUP BY ALL
