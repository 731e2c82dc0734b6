SELECT CASE WHEN regexp_full_match(Date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(Date, '%m/%d/%Y') AS DATE) END AS Date,
       CAST(month(CASE WHEN regexp_full_match(Date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(Date, '%m/%d/%Y') AS DATE) END) AS INTEGER) AS Month,
       CAST(year(CASE WHEN regexp_full_match(Date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(Date, '%m/%d/%Y') AS DATE) END) AS INTEGER) AS Year
FROM calendar_days
