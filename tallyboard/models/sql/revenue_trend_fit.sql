-- The least-squares line through every account's last twelve complete months.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount,
        datediff('month', order_date, max(order_date) OVER ()) AS back
    FROM order_lines
),
monthly AS (
    SELECT account_id, 12 - back AS x, sum(amount) AS total
    FROM lines WHERE back BETWEEN 1 AND 12 AND account_id IS NOT NULL GROUP BY ALL
),
grid AS (SELECT DISTINCT account_id, unnest(range(12)) AS x FROM monthly),
points AS (SELECT *, coalesce(total, 0) AS y FROM grid LEFT JOIN monthly USING (account_id, x))
SELECT account_id, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
    if(min(y) < max(y), regr_r2(y, x), NULL) AS r_squared, intercept + 12 * slope AS next_revenue
FROM points GROUP BY account_id
