-- Rows, distinct lines and late rows per load day.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount
    FROM order_lines
),
loads AS (SELECT *, datediff('month', order_date, loaded_at) >= 2 AS is_late FROM lines)
SELECT loaded_at::DATE AS load_date, count(*) AS row_count, count(DISTINCT line_id) AS line_count,
    count(*) FILTER (is_late) AS late_rows,
    coalesce(sum(amount) FILTER (is_late), 0)::DOUBLE AS late_revenue,
    max(order_date) AS newest_order_date
FROM loads GROUP BY ALL
