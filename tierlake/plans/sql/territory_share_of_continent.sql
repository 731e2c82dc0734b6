WITH lv AS (
    SELECT l.*, p.ProductPrice, p.ProductSubcategoryKey,
           CAST(l.OrderQuantity AS DOUBLE) * p.ProductPrice AS value,
           CASE WHEN regexp_full_match(l.OrderDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(l.OrderDate, '%m/%d/%Y') AS DATE) END AS order_day
    FROM order_lines l LEFT JOIN product_catalog p ON l.ProductKey = p.ProductKey
),
per AS (SELECT TerritoryKey, sum(value) AS revenue FROM lv GROUP BY TerritoryKey),
t AS (
    SELECT s.SalesTerritoryKey, s.Continent, coalesce(per.revenue, 0.0) AS revenue
    FROM sales_territories s LEFT JOIN per ON per.TerritoryKey = s.SalesTerritoryKey
)
SELECT SalesTerritoryKey, Continent, revenue,
       sum(revenue) OVER (PARTITION BY Continent) AS continent_revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY Continent) <> 0
            THEN revenue / sum(revenue) OVER (PARTITION BY Continent) END AS share
FROM t
