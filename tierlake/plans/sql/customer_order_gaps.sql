WITH d AS (
    SELECT DISTINCT CustomerKey, CASE WHEN regexp_full_match(OrderDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(OrderDate, '%m/%d/%Y') AS DATE) END AS day FROM order_lines
    WHERE CustomerKey IS NOT NULL AND CASE WHEN regexp_full_match(OrderDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(OrderDate, '%m/%d/%Y') AS DATE) END IS NOT NULL
),
g AS (SELECT CustomerKey, date_diff('day', lag(day) OVER (PARTITION BY CustomerKey ORDER BY day), day) AS gap FROM d)
SELECT CustomerKey, count(*) AS gaps, avg(gap) AS avg_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g WHERE gap IS NOT NULL GROUP BY CustomerKey
