SELECT ProductSubcategoryKey, SubcategoryName, ProductCategoryKey FROM product_subcategories
