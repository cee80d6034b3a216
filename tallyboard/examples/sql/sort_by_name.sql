-- The latest month's revenue per product line, by name.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount,
        datediff('month', order_date, max(order_date) OVER ()) AS back
    FROM order_lines
)
SELECT product_line, sum(amount)::DOUBLE AS sale
FROM lines WHERE back = 0 GROUP BY ALL ORDER BY product_line
