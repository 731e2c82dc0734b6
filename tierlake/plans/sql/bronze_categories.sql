SELECT ProductCategoryKey, CategoryName FROM product_categories
