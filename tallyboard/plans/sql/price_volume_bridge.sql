-- Three-month growth split into volume, price, new and dropped articles.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount,
        datediff('month', order_date, max(order_date) OVER ()) AS back
    FROM order_lines
),
articles AS (
    SELECT product_line,
        sum(quantity_ordered) FILTER (back >= 3) AS q0, sum(amount) FILTER (back >= 3) AS r0,
        sum(quantity_ordered) FILTER (back <= 2) AS q1, sum(amount) FILTER (back <= 2) AS r1
    FROM lines
    WHERE back <= 5 AND quantity_ordered > 0 AND price_each IS NOT NULL
        AND product_line IS NOT NULL AND product_code IS NOT NULL
    GROUP BY product_line, product_code
)
SELECT product_line,
    coalesce(sum(r0), 0)::DOUBLE AS earlier, coalesce(sum(r1), 0)::DOUBLE AS recent,
    round(coalesce(sum(((q1 - q0) / q0 * r0)::DECIMAL(38, 10)), 0), 6)::DOUBLE AS volume_effect,
    round(coalesce(sum((r1 - q1 / q0 * r0)::DECIMAL(38, 10)), 0), 6)::DOUBLE AS price_effect,
    coalesce(sum(r1) FILTER (q0 IS NULL), 0)::DOUBLE AS new_effect,
    coalesce(sum(-r0) FILTER (q1 IS NULL), 0)::DOUBLE AS dropped_effect
FROM articles GROUP BY product_line
