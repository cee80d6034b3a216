-- Rows and revenue before and after removing repeated loads.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount,
        date_trunc('month', order_date)::DATE AS month
    FROM order_lines
),
kept AS (SELECT * EXCLUDE (loaded_at), count(*) AS copies FROM lines GROUP BY ALL)
SELECT month, product_line, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
    coalesce(sum(amount * copies), 0)::DOUBLE AS revenue_before,
    coalesce(sum(amount), 0)::DOUBLE AS revenue_after
FROM kept GROUP BY ALL
