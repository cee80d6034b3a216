-- The two best product lines of the best country.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount
    FROM order_lines
),
best AS (SELECT country FROM lines GROUP BY country ORDER BY sum(amount) DESC, country LIMIT 1)
SELECT product_line, sum(amount)::DOUBLE AS sale,
    row_number() OVER (ORDER BY sum(amount) DESC, product_line) AS slot
FROM lines SEMI JOIN best USING (country) GROUP BY product_line QUALIFY slot <= 2
