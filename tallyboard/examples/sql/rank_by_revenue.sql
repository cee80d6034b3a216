-- All product lines ranked by history revenue.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount,
        datediff('month', order_date, max(order_date) OVER ()) AS back
    FROM order_lines
)
SELECT product_line, sum(amount)::DOUBLE AS sale,
    rank() OVER (ORDER BY sum(amount) DESC) AS revenue_rank
FROM lines WHERE back >= 2 GROUP BY product_line
