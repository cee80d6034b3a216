-- The current month's best product lines beside the history leaders.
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
),
latest AS (
    SELECT product_line, sum(amount) AS sale,
        row_number() OVER (ORDER BY sale DESC, product_line) AS slot
    FROM lines WHERE back = 0 GROUP BY product_line QUALIFY slot <= 3
)
SELECT latest.product_line, latest.sale::DOUBLE AS sale, slot, best.product_line AS history_leader
FROM latest LEFT JOIN best USING (slot)
