-- Rows without a product line, and the one most often seen with their code.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount
    FROM order_lines
),
votes AS (
    SELECT product_code, product_line AS filled_line, count(*) AS support
    FROM order_lines WHERE NOT product_line SIMILAR TO ' *' GROUP BY product_code, product_line
    QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY support DESC, product_line) = 1
)
SELECT line_id, product_code, filled_line, coalesce(support, 0) AS support,
    amount::DOUBLE AS revenue
FROM lines LEFT JOIN votes USING (product_code) WHERE coalesce(product_line, '') SIMILAR TO ' *'
