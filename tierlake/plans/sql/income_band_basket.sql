WITH s AS (
    SELECT DISTINCT CustomerKey,
           CASE WHEN regexp_full_match(regexp_replace(AnnualIncome, '[$,]', '', 'g'), '[0-9]+')
                THEN TRY_CAST(regexp_replace(AnnualIncome, '[$,]', '', 'g') AS BIGINT) END AS income
    FROM shoppers
),
o AS (
    SELECT l.CustomerKey, l.OrderNumber, count(*) AS lines, coalesce(sum(l.OrderQuantity), 0) AS units
    FROM order_lines l WHERE l.CustomerKey IN (SELECT CustomerKey FROM s)
    GROUP BY l.CustomerKey, l.OrderNumber
)
SELECT s.income, count(DISTINCT o.CustomerKey) AS customers, count(DISTINCT o.OrderNumber) AS orders,
       avg(o.lines) AS avg_lines, avg(o.units) AS avg_units
FROM o JOIN s ON o.CustomerKey = s.CustomerKey
GROUP BY s.income
