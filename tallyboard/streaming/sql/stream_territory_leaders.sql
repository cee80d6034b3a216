-- Each territory's three best product lines of the newest month.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount,
        datediff('month', order_date, max(order_date) OVER ()) AS back
    FROM order_lines
),
pairs AS (
    SELECT territory, product_line,
        coalesce(sum(amount) FILTER (back = 0), 0) AS new,
        coalesce(sum(amount) FILTER (back = 1), 0) AS old
    FROM lines WHERE territory IS NOT NULL AND product_line IS NOT NULL
    GROUP BY ALL HAVING min(back) = 0
)
SELECT territory,
    row_number() OVER (PARTITION BY territory ORDER BY new DESC, product_line) AS slot,
    product_line, new::DOUBLE AS cm, old::DOUBLE AS pm1,
    coalesce(round((new - old) * 1000000 / nullif(old * 100, 0)), 0) / 100 AS cm_vs_pm
FROM pairs QUALIFY slot <= 3
