WITH o AS (
    SELECT OrderNumber, TerritoryKey, coalesce(sum(OrderQuantity), 0) AS units
    FROM order_lines GROUP BY OrderNumber, TerritoryKey
)
SELECT TerritoryKey, count(*) AS orders,
       CAST(quantile_cont(units, 0.5) AS DOUBLE) AS median_units,
       avg(units) AS mean_units
FROM o GROUP BY TerritoryKey
