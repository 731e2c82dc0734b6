SELECT line_items, count(*) AS orders
FROM (SELECT OrderNumber, count(DISTINCT OrderLineItem) AS line_items FROM order_lines GROUP BY OrderNumber)
GROUP BY line_items
