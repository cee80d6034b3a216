-- The six best product lines' trend as chart points.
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
),
cells AS (
    SELECT month, slot, sum(amount) AS revenue
    FROM lines JOIN best USING (product_line) WHERE back <= 11 GROUP BY ALL
),
axis AS (SELECT month, row_number() OVER (ORDER BY month) AS position FROM cells GROUP BY month),
grid AS (SELECT *, unnest(range(1, 7)) AS slot FROM axis)
SELECT position, strftime(month, '%b-%Y') AS category, slot, 'P' || slot AS series, product_line,
    coalesce(revenue, 0)::DOUBLE AS value
FROM grid LEFT JOIN cells USING (month, slot) LEFT JOIN best USING (slot)
