-- The change from the previous month as table text.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount,
        datediff('month', order_date, max(order_date) OVER ()) AS back
    FROM order_lines
),
totals AS (
    SELECT product_line,
        coalesce(sum(amount) FILTER (back = 0), 0) AS new,
        coalesce(sum(amount) FILTER (back = 1), 0) AS old
    FROM lines WHERE back <= 5 GROUP BY product_line
)
SELECT product_line,
    format('${:,}', round(new - old)::HUGEINT) AS label
FROM totals
