-- Twelve months of the six best product lines.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount,
        date_trunc('month', order_date)::DATE AS month,
        datediff('month', order_date, max(order_date) OVER ()) AS back
    FROM order_lines
),
best AS (
    SELECT product_line, sum(amount) AS sale,
        row_number() OVER (ORDER BY sale DESC, product_line) AS slot
    FROM lines WHERE back >= 2 GROUP BY product_line QUALIFY slot <= 6
)
SELECT month, strftime(month, '%b-%Y') AS date_col,
    coalesce(sum(amount) FILTER (slot = 1), 0)::DOUBLE AS p1,
    coalesce(sum(amount) FILTER (slot = 2), 0)::DOUBLE AS p2,
    coalesce(sum(amount) FILTER (slot = 3), 0)::DOUBLE AS p3,
    coalesce(sum(amount) FILTER (slot = 4), 0)::DOUBLE AS p4,
    coalesce(sum(amount) FILTER (slot = 5), 0)::DOUBLE AS p5,
    coalesce(sum(amount) FILTER (slot = 6), 0)::DOUBLE AS p6
FROM lines JOIN best USING (product_line)
WHERE back <= 11 GROUP BY month ORDER BY month
