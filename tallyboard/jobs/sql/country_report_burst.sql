-- Every country's own top-three product trend.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount,
        date_trunc('month', order_date)::DATE AS month,
        datediff('month', order_date, max(order_date) OVER ()) AS back
    FROM order_lines
),
best AS (
    SELECT country, product_line, coalesce(sum(amount), 0) AS sale,
        row_number() OVER (PARTITION BY country ORDER BY sale DESC, product_line) AS slot
    FROM lines WHERE back >= 2 AND product_line IS NOT NULL
    GROUP BY country, product_line QUALIFY slot <= 3
),
cells AS (
    SELECT country, slot, month, sum(amount) AS total
    FROM lines JOIN best USING (country, product_line) WHERE back <= 11 GROUP BY ALL
)
SELECT country, slot, product_line, month, strftime(month, '%b-%Y') AS date_col,
    coalesce(total, 0)::DOUBLE AS revenue
FROM best JOIN (SELECT DISTINCT country, month FROM cells) USING (country)
LEFT JOIN cells USING (country, slot, month)
