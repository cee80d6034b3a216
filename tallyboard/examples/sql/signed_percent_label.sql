-- Monthly growth as a headline.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount,
        datediff('month', order_date, max(order_date) OVER ()) AS back
    FROM order_lines
),
totals AS (
    SELECT product_line,
        coalesce(sum(amount) FILTER (back = 0), 0) AS new,
        coalesce(sum(amount) FILTER (back = 1), 0) AS old
    FROM lines WHERE back <= 5 GROUP BY product_line
),
changes AS (
    SELECT *, round_even((new - old) * 10000 / nullif(old * 100, 0), 0)::BIGINT AS points
    FROM totals
)
SELECT product_line, if(points >= 0, '+ ', ' ') || points || '%' AS label FROM changes
