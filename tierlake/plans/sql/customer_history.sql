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
