WITH days AS (SELECT DISTINCT CASE WHEN regexp_full_match(Date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(Date, '%m/%d/%Y') AS DATE) END AS day FROM calendar_days)
SELECT day,
       CAST(year(day) AS INTEGER) AS year,
       CAST(quarter(day) AS INTEGER) AS quarter,
       CAST(month(day) AS INTEGER) AS month,
       CAST(dayofmonth(day) AS INTEGER) AS day_of_month,
       CAST(isodow(day) AS INTEGER) AS day_of_week,
       CAST(weekofyear(day) AS INTEGER) AS iso_week,
       isodow(day) >= 6 AS is_weekend,
       strftime(day, '%B') AS month_name
FROM days WHERE day IS NOT NULL
