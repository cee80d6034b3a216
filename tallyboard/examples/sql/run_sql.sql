-- Revenue per customer segment.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount
    FROM order_lines
)
SELECT segment, sum(amount)::DOUBLE AS revenue
FROM lines LEFT JOIN buyer_accounts USING (account_id) GROUP BY segment
