SELECT DISTINCT CustomerKey, Prefix, FirstName, LastName, BirthDate, MaritalStatus, Gender, EmailAddress, AnnualIncome, TotalChildren, EducationLevel, Occupation, HomeOwner, concat_ws(' ', Prefix, FirstName, LastName) AS fullName
FROM shoppers
