-- The six best territories' previous and current month as chart points.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount,
        datediff('month', order_date, max(order_date) OVER ()) AS back
    FROM order_lines
),
totals AS (
    SELECT territory,
        coalesce(sum(amount) FILTER (back = 1), 0) AS old,
        coalesce(sum(amount) FILTER (back = 0), 0) AS new
    FROM lines WHERE back <= 1 AND territory IS NOT NULL GROUP BY territory
),
ranked AS (SELECT *, row_number() OVER (ORDER BY new DESC, territory) AS position FROM totals)
SELECT position, territory AS category,
    unnest(range(1, 3)) AS slot, unnest(['Previous month', 'Current month']) AS series,
    unnest([old, new])::DOUBLE AS value
FROM ranked WHERE position <= 6
