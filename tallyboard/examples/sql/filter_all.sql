-- The last twelve months' returns in territory NA.
WITH lines AS (
    SELECT *,
        datediff('month', order_date, max(order_date) OVER ()) AS back
    FROM order_lines
)
SELECT order_date, product_line, quantity_ordered, price_each::DOUBLE AS price_each,
    territory, country, state
FROM lines WHERE back <= 11 AND territory = 'NA' AND quantity_ordered < 0
