-- The top-six ranking of every month, each added up from its own history.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount,
        date_trunc('month', order_date)::DATE AS month
    FROM order_lines
),
monthly AS (SELECT month, product_line, sum(amount) AS total FROM lines GROUP BY ALL),
anchors AS (SELECT DISTINCT month AS anchor_month FROM monthly),
best AS (
    SELECT anchor_month, product_line, sum(total) AS sale,
        row_number() OVER (PARTITION BY anchor_month ORDER BY sale DESC, product_line) AS slot
    FROM anchors JOIN monthly ON month <= anchor_month - INTERVAL 2 MONTH
    GROUP BY anchor_month, product_line QUALIFY slot <= 6
)
SELECT anchor_month, slot, best.product_line, sale::DOUBLE AS sale,
    coalesce(total, 0)::DOUBLE AS month_revenue
FROM best LEFT JOIN monthly
    ON month = anchor_month AND monthly.product_line IS NOT DISTINCT FROM best.product_line
