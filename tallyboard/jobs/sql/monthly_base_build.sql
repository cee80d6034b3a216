-- Totals per month, product line and place.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount,
        date_trunc('month', order_date)::DATE AS month
    FROM order_lines
)
SELECT month, product_line, territory, country, state,
    count(*) AS row_count, max(order_date) AS last_order_date, sum(amount)::DOUBLE AS revenue
FROM lines WHERE month IS NOT NULL GROUP BY ALL
