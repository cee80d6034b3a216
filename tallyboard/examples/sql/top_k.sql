-- The ten best-selling articles.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount
    FROM order_lines
)
SELECT product_code, sum(amount)::DOUBLE AS sale,
    row_number() OVER (ORDER BY sum(amount) DESC, product_code) AS slot
FROM lines GROUP BY product_code QUALIFY slot <= 10
