-- The six best product lines and their shares once every row has arrived.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount,
        date_trunc('month', order_date)::DATE AS month,
        datediff('month', order_date, max(order_date) OVER ()) AS back
    FROM order_lines
),
best AS (
    SELECT product_line, sum(amount) AS sale,
        row_number() OVER (ORDER BY sale DESC, product_line) AS slot
    FROM lines WHERE back >= 2 GROUP BY product_line QUALIFY slot <= 6
)
SELECT slot, product_line, sale::DOUBLE AS sale,
    round_even(sale * 10000 / nullif(sum(sale) OVER () * 100, 0), 0)::BIGINT AS share,
    (SELECT max(month) FROM lines) AS anchor_month
FROM best
