-- The best of the last twelve months for each of the three product slots.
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
),
cells AS (
    SELECT month, slot, sum(amount) AS total
    FROM lines JOIN best USING (product_line) WHERE back <= 11 GROUP BY ALL
),
grid AS (SELECT DISTINCT month, unnest(range(1, 4)) AS slot FROM cells)
SELECT slot, month, coalesce(total, 0)::DOUBLE AS value
FROM grid LEFT JOIN cells USING (month, slot)
QUALIFY row_number() OVER (PARTITION BY slot ORDER BY value DESC, month) = 1
