-- Three-month growth split by how each buyer moved.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount,
        datediff('month', order_date, max(order_date) OVER ()) AS back
    FROM order_lines
),
pairs AS (
    SELECT product_line, bool_or(back > 5) AS bought_before,
        sum(coalesce(amount, 0)) FILTER (back BETWEEN 3 AND 5) AS old,
        sum(coalesce(amount, 0)) FILTER (back <= 2) AS new
    FROM lines WHERE account_id IS NOT NULL AND product_line IS NOT NULL
    GROUP BY product_line, account_id HAVING min(back) <= 5
)
SELECT product_line,
    CASE
        WHEN old IS NULL THEN if(bought_before, 'returned', 'new')
        WHEN new IS NULL THEN 'lost' WHEN new > old THEN 'up' WHEN new < old THEN 'down' ELSE 'flat'
    END AS movement,
    count(*) AS accounts,
    coalesce(sum(old), 0)::DOUBLE AS earlier, coalesce(sum(new), 0)::DOUBLE AS recent
FROM pairs GROUP BY ALL
