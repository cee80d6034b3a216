-- The current month scaled up by the pace of the twelve before.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount,
        datediff('month', order_date, max(order_date) OVER ()) AS back
    FROM order_lines
),
latest AS (SELECT max(order_date) AS d FROM order_lines),
totals AS (
    SELECT product_line, coalesce(sum(amount) FILTER (back = 0), 0)::DOUBLE AS month_to_date,
        sum(amount) FILTER (back > 0 AND day(order_date) <= (SELECT day(d) FROM latest)) AS early,
        sum(amount) FILTER (back > 0) AS whole, (SELECT d = last_day(d) FROM latest) AS is_over
    FROM lines WHERE back <= 12 AND product_line IS NOT NULL
    GROUP BY product_line HAVING min(back) = 0
)
SELECT product_line, month_to_date,
    CASE WHEN is_over THEN 1 WHEN early > 0 AND whole > 0 THEN early / whole END AS pace,
    month_to_date / pace AS projected
FROM totals
