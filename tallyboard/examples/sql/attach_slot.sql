-- The order lines of the three best product lines with their slots.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount,
        datediff('month', order_date, max(order_date) OVER ()) AS back
    FROM order_lines
),
best AS (
    SELECT product_line, sum(amount) AS sale,
        row_number() OVER (ORDER BY sale DESC, product_line) AS slot
    FROM lines WHERE back >= 2 GROUP BY product_line QUALIFY slot <= 3
)
SELECT product_line, line_id, slot FROM order_lines JOIN best USING (product_line)
