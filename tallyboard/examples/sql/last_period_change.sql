-- Each country's change between its last two months with sales.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount,
        date_trunc('month', order_date)::DATE AS month
    FROM order_lines
),
paired AS (
    SELECT country, month AS current_month, lag(month) OVER in_order AS previous_month,
        coalesce(sum(amount), 0) AS new, lag(new) OVER in_order AS old
    FROM lines WHERE month IS NOT NULL GROUP BY country, month
    WINDOW in_order AS (PARTITION BY country ORDER BY month)
    QUALIFY lead(month) OVER in_order IS NULL
)
SELECT country, current_month, previous_month,
    new::DOUBLE AS current_total, old::DOUBLE AS previous_total,
    round_even((new - old) * 10000 / nullif(old * 100, 0), 0)::BIGINT AS "percent"
FROM paired
