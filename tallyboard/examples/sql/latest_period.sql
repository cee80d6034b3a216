-- The last month in which each product line sold.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount,
        date_trunc('month', order_date)::DATE AS month
    FROM order_lines
)
SELECT product_line, month, sum(amount)::DOUBLE AS revenue
FROM lines GROUP BY product_line, month QUALIFY month = max(month) OVER (PARTITION BY product_line)
