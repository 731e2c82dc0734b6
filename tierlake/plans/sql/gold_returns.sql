SELECT ReturnDate, TerritoryKey, ProductKey, ReturnQuantity FROM product_returns
