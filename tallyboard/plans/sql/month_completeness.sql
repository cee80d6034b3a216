-- The percentage of each month's revenue loaded within zero, one and two months.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount,
        date_trunc('month', order_date)::DATE AS month
    FROM order_lines
),
arrivals AS (
    SELECT *, datediff('month', order_date, loaded_at) AS late
    FROM lines WHERE order_date IS NOT NULL
)
SELECT month, territory, coalesce(sum(amount), 0)::DOUBLE AS revenue,
    100 * coalesce(sum(amount) FILTER (late <= 0), 0) / nullif(revenue, 0) AS known_0,
    100 * coalesce(sum(amount) FILTER (late <= 1), 0) / nullif(revenue, 0) AS known_1,
    100 * coalesce(sum(amount) FILTER (late <= 2), 0) / nullif(revenue, 0) AS known_2,
    max(loaded_at::DATE - order_date) AS longest_delay
FROM arrivals GROUP BY month, territory
