-- Growth of the last three months over the three before.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount,
        datediff('month', order_date, max(order_date) OVER ()) AS back
    FROM order_lines
),
totals AS (
    SELECT product_line,
        coalesce(sum(amount) FILTER (back <= 2), 0) AS new,
        coalesce(sum(amount) FILTER (back >= 3), 0) AS old
    FROM lines WHERE back <= 5 GROUP BY product_line
)
SELECT product_line,
    coalesce(round((new - old) * 1000000 / nullif(old * 100, 0)), 0) / 100 AS growth
FROM totals
