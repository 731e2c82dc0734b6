WITH v AS (
    SELECT l.ProductKey, date_diff('day', CASE WHEN regexp_full_match(l.StockDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(l.StockDate, '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_full_match(l.OrderDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(l.OrderDate, '%m/%d/%Y') AS DATE) END) AS lead
    FROM order_lines l
)
SELECT p.ProductSubcategoryKey, count(*) AS lines, avg(lead) AS avg_lead_days,
       CAST(min(lead) AS INTEGER) AS min_lead_days, CAST(max(lead) AS INTEGER) AS max_lead_days
FROM v LEFT JOIN product_catalog p ON v.ProductKey = p.ProductKey
WHERE lead IS NOT NULL
GROUP BY p.ProductSubcategoryKey
