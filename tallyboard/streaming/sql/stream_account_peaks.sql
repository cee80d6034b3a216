-- Every account's best month and latest month.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount,
        date_trunc('month', order_date)::DATE AS month
    FROM order_lines
),
monthly AS (
    SELECT account_id, month, coalesce(sum(amount), 0) AS total
    FROM lines WHERE account_id IS NOT NULL AND month IS NOT NULL GROUP BY ALL
)
SELECT account_id, count(*) AS active_months,
    first(month ORDER BY total DESC, month) AS peak_month, max(total)::DOUBLE AS peak_revenue,
    max(month) AS latest_month, arg_max(total, month)::DOUBLE AS latest_revenue
FROM monthly GROUP BY account_id
