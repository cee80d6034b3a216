-- All-time revenue per product line.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount
    FROM order_lines
)
SELECT product_line, sum(amount)::DOUBLE AS sale FROM lines GROUP BY ALL
