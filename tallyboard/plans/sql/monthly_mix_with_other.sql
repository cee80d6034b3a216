-- Monthly shares of the six best product lines and of everything else.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount,
        date_trunc('month', order_date)::DATE AS month,
        datediff('month', order_date, max(order_date) OVER ()) AS back
    FROM order_lines
),
best AS (
    SELECT product_line,
        row_number() OVER (ORDER BY coalesce(sum(amount), 0) DESC, product_line) AS slot
    FROM lines WHERE back >= 2 AND product_line IS NOT NULL GROUP BY product_line QUALIFY slot <= 6
),
cells AS (
    SELECT month, coalesce(slot, 7) AS slot, sum(amount) AS total
    FROM lines LEFT JOIN best USING (product_line) WHERE back <= 11 GROUP BY ALL
),
grid AS (SELECT DISTINCT month, unnest(range(1, 8)) AS slot FROM cells)
SELECT month, slot, product_line, coalesce(total, 0)::DOUBLE AS revenue,
    100 * revenue / nullif(sum(total) OVER (PARTITION BY month), 0) AS share
FROM grid LEFT JOIN cells USING (month, slot) LEFT JOIN best USING (slot)
WHERE slot = 7 OR product_line IS NOT NULL
