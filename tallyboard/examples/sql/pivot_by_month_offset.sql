-- Each product line's last six months.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount,
        datediff('month', order_date, max(order_date) OVER ()) AS back
    FROM order_lines
)
SELECT product_line,
    coalesce(sum(amount) FILTER (back = 5), 0)::DOUBLE AS pm5,
    coalesce(sum(amount) FILTER (back = 4), 0)::DOUBLE AS pm4,
    coalesce(sum(amount) FILTER (back = 3), 0)::DOUBLE AS pm3,
    coalesce(sum(amount) FILTER (back = 2), 0)::DOUBLE AS pm2,
    coalesce(sum(amount) FILTER (back = 1), 0)::DOUBLE AS pm1,
    coalesce(sum(amount) FILTER (back = 0), 0)::DOUBLE AS cm
FROM lines WHERE back <= 5 GROUP BY product_line
