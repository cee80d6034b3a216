-- The product lines with more than the average revenue.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount
    FROM order_lines
)
SELECT product_line, sum(amount)::DOUBLE AS sale
FROM lines GROUP BY product_line QUALIFY sale > avg(sale) OVER ()
