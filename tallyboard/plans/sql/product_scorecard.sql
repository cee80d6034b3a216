-- Six months and growth of the current month's three best product lines.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount,
        datediff('month', order_date, max(order_date) OVER ()) AS back
    FROM order_lines
),
latest AS (
    SELECT product_line, sum(amount) AS sale,
        row_number() OVER (ORDER BY sale DESC, product_line) AS slot
    FROM lines WHERE back = 0 GROUP BY product_line QUALIFY slot <= 3
),
card AS (
    SELECT product_line,
        coalesce(sum(amount) FILTER (back = 5), 0) AS pm5,
        coalesce(sum(amount) FILTER (back = 4), 0) AS pm4,
        coalesce(sum(amount) FILTER (back = 3), 0) AS pm3,
        coalesce(sum(amount) FILTER (back = 2), 0) AS pm2,
        coalesce(sum(amount) FILTER (back = 1), 0) AS pm1,
        coalesce(sum(amount) FILTER (back = 0), 0) AS cm,
        pm5 + pm4 + pm3 AS earlier, pm2 + pm1 + cm AS recent,
        coalesce(round((cm - pm1) * 1000000 / nullif(pm1 * 100, 0)), 0) / 100 AS monthly,
        coalesce(round((recent - earlier) * 1000000 / nullif(earlier * 100, 0)), 0) / 100 AS blocks
    FROM lines SEMI JOIN latest USING (product_line) GROUP BY product_line
)
SELECT product_line,
    round(pm5)::BIGINT AS pm5, round(pm4)::BIGINT AS pm4, round(pm3)::BIGINT AS pm3,
    round(pm2)::BIGINT AS pm2, round(pm1)::BIGINT AS pm1, round(cm)::BIGINT AS cm,
    monthly::DECIMAL(38, 2) || '%' AS cm_vs_pm,
    blocks::DECIMAL(38, 2) || '%' AS c3m_vs_p3m
FROM card ORDER BY product_line
