-- Every territory's previous and current month as currency.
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
)
SELECT territory,
    format('${:,}', round(old)::HUGEINT) AS pm1, format('${:,}', round(new)::HUGEINT) AS cm
FROM totals
