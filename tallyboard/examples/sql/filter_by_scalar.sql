-- The order lines of the best product line.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount,
        datediff('month', order_date, max(order_date) OVER ()) AS back
    FROM order_lines
),
best AS (
    SELECT product_line, sum(amount) AS sale,
        row_number() OVER (ORDER BY sale DESC, product_line) AS slot
    FROM lines WHERE back >= 2 GROUP BY product_line QUALIFY slot <= 1
)
SELECT order_date, product_line, quantity_ordered, price_each::DOUBLE AS price_each,
    territory, country, state
FROM order_lines WHERE product_line = (SELECT product_line FROM best)
