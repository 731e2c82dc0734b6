SELECT SalesTerritoryKey, Region, Country, Continent FROM sales_territories
