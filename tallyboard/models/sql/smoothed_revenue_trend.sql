-- Holt's level and slope per product line and country, month by month.
WITH RECURSIVE lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount,
        date_trunc('month', order_date)::DATE AS month,
        datediff('month', order_date, max(order_date) OVER ()) AS back
    FROM order_lines
),
monthly AS (
    SELECT product_line, country, back, sum(amount) AS total
    FROM lines
    WHERE back BETWEEN 1 AND 24 AND product_line IS NOT NULL AND country IS NOT NULL GROUP BY ALL
),
grid AS (SELECT DISTINCT product_line, country, unnest(range(1, 25)) AS back FROM monthly),
series AS (
    SELECT product_line, country, back, coalesce(total, 0) AS total,
        ((SELECT max(month) FROM lines) - to_months(back::INT))::DATE AS month
    FROM grid LEFT JOIN monthly USING (product_line, country, back)
),
smoothed AS (
    SELECT *, total::DOUBLE AS level, 0::DOUBLE AS slope FROM series WHERE back = 24
    UNION ALL
    SELECT series.*, 0.5 * series.total::DOUBLE + 0.5 * (level + slope) AS new_level,
        0.25 * (new_level - level) + 0.75 * slope
    FROM series JOIN smoothed USING (product_line, country) WHERE series.back = smoothed.back - 1
)
SELECT product_line, country, month, total::DOUBLE AS revenue, level, slope
FROM smoothed WHERE back <= 12
