WITH u AS (
    SELECT ProductKey, OrderQuantity AS sold, NULL::INTEGER AS ret FROM order_lines
    UNION ALL
    SELECT ProductKey, NULL::INTEGER, ReturnQuantity FROM product_returns
),
g AS (
    SELECT ProductKey, CAST(coalesce(sum(sold), 0) AS BIGINT) AS units_sold,
           CAST(coalesce(sum(ret), 0) AS BIGINT) AS units_returned
    FROM u GROUP BY ProductKey
)
SELECT *, CASE WHEN units_sold <> 0 THEN units_returned / units_sold END AS return_rate FROM g
