-- The latest monthly change of the three best product lines together.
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
    FROM lines WHERE back >= 2 GROUP BY product_line QUALIFY slot <= 3
),
change AS (
    SELECT month AS current_month, lag(month) OVER in_order AS previous_month,
        coalesce(sum(amount), 0) AS new, lag(new) OVER in_order AS old,
        round_even((new - old) * 10000 / nullif(old * 100, 0), 0)::BIGINT AS points
    FROM lines SEMI JOIN best USING (product_line)
    WHERE back <= 11 GROUP BY month WINDOW in_order AS (ORDER BY month)
    QUALIFY month = max(month) OVER ()
)
SELECT current_month, previous_month, new::DOUBLE AS current_total, old::DOUBLE AS previous_total,
    points AS "percent", if(points >= 0, '+ ', ' ') || points || '%' AS label
FROM change
