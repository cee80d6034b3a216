-- The combined monthly revenue of the three best product lines.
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
    FROM lines WHERE back >= 2 GROUP BY product_line QUALIFY slot <= 3
)
SELECT month, coalesce(sum(amount), 0)::DOUBLE AS total
FROM lines SEMI JOIN best USING (product_line) WHERE back <= 11 GROUP BY month
