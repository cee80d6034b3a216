-- Each product line's articles with their running share of revenue.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount,
        datediff('month', order_date, max(order_date) OVER ()) AS back
    FROM order_lines
),
articles AS (
    SELECT product_line, product_code, sum(amount) AS total
    FROM lines WHERE back >= 2 AND product_line IS NOT NULL AND product_code IS NOT NULL
    GROUP BY ALL HAVING total > 0
)
SELECT product_line, product_code, total::DOUBLE AS sale, row_number() OVER so_far AS position,
    100 * sum(total) OVER so_far / sum(total) OVER whole AS running_share,
    5 * (sum(total) OVER so_far - total) < 4 * sum(total) OVER whole AS is_core
FROM articles
WINDOW whole AS (PARTITION BY product_line),
    so_far AS (PARTITION BY product_line ORDER BY total DESC, product_code)
