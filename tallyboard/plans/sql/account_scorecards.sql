-- Six months and growth for every buying account.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount,
        datediff('month', order_date, max(order_date) OVER ()) AS back
    FROM order_lines
),
card AS (
    SELECT account_id,
        coalesce(sum(amount) FILTER (back = 5), 0) AS pm5,
        coalesce(sum(amount) FILTER (back = 4), 0) AS pm4,
        coalesce(sum(amount) FILTER (back = 3), 0) AS pm3,
        coalesce(sum(amount) FILTER (back = 2), 0) AS pm2,
        coalesce(sum(amount) FILTER (back = 1), 0) AS pm1,
        coalesce(sum(amount) FILTER (back = 0), 0) AS cm,
        pm5 + pm4 + pm3 AS earlier, pm2 + pm1 + cm AS recent
    FROM lines WHERE back <= 5 AND account_id IS NOT NULL GROUP BY account_id
)
SELECT account_id, account_name, COLUMNS('^(pm.|cm)$')::DOUBLE,
    coalesce(round((cm - pm1) * 1000000 / nullif(pm1 * 100, 0)), 0) / 100 AS cm_vs_pm,
    coalesce(round((recent - earlier) * 1000000 / nullif(earlier * 100, 0)), 0) / 100 AS c3m_vs_p3m
FROM card LEFT JOIN buyer_accounts USING (account_id)
