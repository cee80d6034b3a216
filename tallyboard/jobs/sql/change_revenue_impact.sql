-- Rows and revenue that the pending changes would remove and add.
WITH winners AS (
    FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY changed_at DESC, change_id DESC) = 1
),
moves AS (
    SELECT *, quantity_ordered * price_each::DECIMAL(24, 2) AS amount, change_id IS NULL AS leaves
    FROM (
        FROM order_lines SEMI JOIN winners USING (line_id)
        UNION ALL BY NAME
        FROM winners WHERE change_type <> 'D'
    )
)
SELECT date_trunc('month', order_date)::DATE AS month, product_line,
    count(*) FILTER (leaves) AS rows_removed, count(*) FILTER (NOT leaves) AS rows_added,
    coalesce(sum(amount) FILTER (leaves), 0)::DOUBLE AS revenue_removed,
    coalesce(sum(amount) FILTER (NOT leaves), 0)::DOUBLE AS revenue_added,
    coalesce(sum(if(leaves, -amount, amount)), 0)::DOUBLE AS net_change
FROM moves GROUP BY ALL
