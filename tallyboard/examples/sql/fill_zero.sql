-- Revenue per article, 0 if it has no amounts.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount
    FROM order_lines
)
SELECT product_code, coalesce(sum(amount), 0)::DOUBLE AS revenue FROM lines GROUP BY ALL
