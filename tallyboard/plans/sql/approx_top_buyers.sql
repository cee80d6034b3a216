-- The pairs with at least a thousandth of gross revenue, from a total for every pair.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount
    FROM order_lines
)
SELECT account_id, product_line, sum(amount)::DOUBLE AS gross_estimate,
    sum(sum(amount)) OVER ()::DOUBLE AS total_gross
FROM lines WHERE amount > 0 AND account_id IS NOT NULL AND product_line IS NOT NULL
GROUP BY account_id, product_line QUALIFY sum(amount) * 1000 >= sum(sum(amount)) OVER ()
