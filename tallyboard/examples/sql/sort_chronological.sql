-- The revenue of every month, oldest first.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount,
        date_trunc('month', order_date)::DATE AS month
    FROM order_lines
)
SELECT month, strftime(month, '%b-%Y') AS date_col, sum(amount)::DOUBLE AS revenue
FROM lines WHERE month IS NOT NULL GROUP BY month ORDER BY month
