WITH m AS (
    SELECT DISTINCT CustomerKey, date_trunc('month', CASE WHEN regexp_full_match(OrderDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(OrderDate, '%m/%d/%Y') AS DATE) END) AS month_start
    FROM order_lines
    WHERE CustomerKey IS NOT NULL AND CASE WHEN regexp_full_match(OrderDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(OrderDate, '%m/%d/%Y') AS DATE) END IS NOT NULL
),
f AS (SELECT CustomerKey, min(month_start) AS first_month FROM m GROUP BY CustomerKey),
a AS (
    SELECT strftime(f.first_month, '%Y-%m') AS cohort,
           CAST(date_diff('month', f.first_month, m.month_start) AS INTEGER) AS months_since,
           count(*) AS customers
    FROM m JOIN f ON m.CustomerKey = f.CustomerKey GROUP BY ALL
),
s AS (SELECT strftime(first_month, '%Y-%m') AS cohort, count(*) AS cohort_size FROM f GROUP BY ALL)
SELECT a.cohort, a.months_since, a.customers, s.cohort_size, a.customers / s.cohort_size AS retention
FROM a JOIN s ON a.cohort = s.cohort
