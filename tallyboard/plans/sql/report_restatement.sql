-- Monthly revenues and ranks that the latest month's loads have changed.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount,
        date_trunc('month', order_date)::DATE AS month
    FROM order_lines
),
cutoff AS (SELECT date_trunc('month', max(loaded_at)) FROM order_lines),
past AS (FROM lines WHERE product_line IS NOT NULL AND order_date < (FROM cutoff)),
earlier AS (
    SELECT month, product_line, coalesce(sum(amount), 0) AS old_total,
        rank() OVER (PARTITION BY month ORDER BY old_total DESC) AS old_rank
    FROM past WHERE loaded_at < (FROM cutoff) GROUP BY month, product_line
),
later AS (
    SELECT month, product_line, coalesce(sum(amount), 0) AS new_total,
        rank() OVER (PARTITION BY month ORDER BY new_total DESC) AS new_rank
    FROM past GROUP BY month, product_line
)
SELECT month, product_line, old_total::DOUBLE AS old_revenue, new_total::DOUBLE AS new_revenue,
    (new_total - coalesce(old_total, 0))::DOUBLE AS difference, old_rank, new_rank
FROM later LEFT JOIN earlier USING (month, product_line)
WHERE old_total IS DISTINCT FROM new_total OR old_rank IS DISTINCT FROM new_rank
