-- Twelve months of product revenue as three quarterly runs saw it.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount,
        date_trunc('month', order_date)::DATE AS month
    FROM order_lines
),
runs AS (
    SELECT unnest(range(1, 4)) AS run_no,
        date_trunc('month', max(loaded_at)) + to_months(unnest([-5, -2, 1])) AS run_time
    FROM order_lines
),
seen AS (
    FROM lines JOIN runs ON loaded_at < run_time
    QUALIFY datediff('month', month, max(month) OVER (PARTITION BY run_no)) <= 11
)
SELECT run_no, strftime(run_time, '%m%d%y_%H%M') AS stamp, month, product_line,
    sum(amount)::DOUBLE AS revenue
FROM seen GROUP BY ALL
