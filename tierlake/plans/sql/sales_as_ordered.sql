WITH versions AS (
  WITH times AS (
    SELECT extracted_at, row_number() OVER (ORDER BY extracted_at) AS n, lead(extracted_at) OVER (ORDER BY extracted_at) AS following
    FROM (SELECT DISTINCT extracted_at FROM shopper_extracts)
  ), seen AS (
    SELECT s.*, n, following FROM (SELECT DISTINCT * FROM shopper_extracts) s JOIN times USING (extracted_at)
  ), runs AS (
    SELECT *, n - row_number() OVER (
      PARTITION BY CustomerKey, Prefix, FirstName, LastName, BirthDate, MaritalStatus, Gender, EmailAddress,
        AnnualIncome, TotalChildren, EducationLevel, Occupation, HomeOwner ORDER BY n) AS run
    FROM seen
  )
  SELECT CustomerKey, Prefix, FirstName, LastName, BirthDate, MaritalStatus, Gender, EmailAddress, AnnualIncome,
    TotalChildren, EducationLevel, Occupation, HomeOwner, min(extracted_at) AS valid_from, arg_max(struct_pack(f := following), n).f AS valid_to
  FROM runs
  GROUP BY CustomerKey, Prefix, FirstName, LastName, BirthDate, MaritalStatus, Gender, EmailAddress, AnnualIncome,
    TotalChildren, EducationLevel, Occupation, HomeOwner, run
), prices AS (
  SELECT DISTINCT ProductKey, ValidFrom, ListPrice FROM product_prices
), lines AS (
  SELECT *, row_number() OVER () AS id, CASE WHEN regexp_full_match(OrderDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(OrderDate, '%m/%d/%Y') AS DATE) END AS order_date FROM order_lines
), priced AS (
  SELECT l.id, arg_max(p.ListPrice, p.ValidFrom) AS ListPrice
  FROM lines l JOIN prices p ON l.ProductKey = p.ProductKey AND p.ValidFrom <= l.order_date
  GROUP BY l.id
)
SELECT OrderNumber, OrderLineItem, source_file, order_date, l.ProductKey, l.CustomerKey, v.valid_from AS customer_valid_from,
  v.MaritalStatus, v.AnnualIncome, v.TotalChildren, OrderQuantity, ListPrice, OrderQuantity * ListPrice AS revenue
FROM lines l LEFT JOIN priced USING (id)
LEFT JOIN versions v ON v.CustomerKey = l.CustomerKey AND v.valid_from <= l.order_date
  AND (v.valid_to > l.order_date OR v.valid_to IS NULL)
