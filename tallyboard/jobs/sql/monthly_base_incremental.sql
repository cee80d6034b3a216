-- The running summary, computed in a single pass over all loads.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount,
        date_trunc('month', order_date)::DATE AS month
    FROM order_lines
),
loads AS (
    SELECT *, greatest(0, 3 - datediff('month', loaded_at, max(loaded_at) OVER ())) AS load_no
    FROM lines
)
SELECT month, product_line, territory, count(*) AS row_count, sum(amount)::DOUBLE AS revenue,
    min(load_no) AS first_load, max(load_no) AS last_load
FROM loads WHERE month IS NOT NULL GROUP BY ALL
