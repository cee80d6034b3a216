-- Current revenue in whole dollars, halves to even.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount,
        datediff('month', order_date, max(order_date) OVER ()) AS back
    FROM order_lines
),
totals AS (
    SELECT product_line,
        coalesce(sum(amount) FILTER (back = 0), 0) AS new
    FROM lines WHERE back <= 5 GROUP BY product_line
)
SELECT product_line,
    round_even(new, 0)::BIGINT AS dollars
FROM totals
