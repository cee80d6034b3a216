-- Control totals per order month.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount,
        date_trunc('month', order_date)::DATE AS month
    FROM order_lines
)
SELECT month, count(*) AS row_count, sum(quantity_ordered)::BIGINT AS quantity,
    count(DISTINCT product_line) AS product_lines,
    count(*) FILTER (territory = 'NA') AS na_rows, sum(amount)::DOUBLE AS revenue
FROM lines GROUP BY month
