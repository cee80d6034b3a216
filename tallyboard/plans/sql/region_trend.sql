-- Twelve months of the best product line in its two best regions.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount,
        date_trunc('month', order_date)::DATE AS month,
        datediff('month', order_date, max(order_date) OVER ()) AS back,
        if(territory = 'NA', country || '-' || state, territory) AS region
    FROM order_lines
),
best AS (
    SELECT product_line, sum(amount) AS sale,
        row_number() OVER (ORDER BY sale DESC, product_line) AS slot
    FROM lines WHERE back >= 2 GROUP BY product_line QUALIFY slot <= 1
),
leader AS (SELECT * FROM lines SEMI JOIN best USING (product_line)),
regions AS (
    SELECT region, sum(amount) AS sale,
        row_number() OVER (ORDER BY sale DESC, region) AS slot
    FROM leader WHERE back >= 2 GROUP BY region QUALIFY slot <= 2
)
SELECT month, strftime(month, '%b-%Y') AS date_col,
    sum(amount) FILTER (slot = 1)::DOUBLE AS r1,
    sum(amount) FILTER (slot = 2)::DOUBLE AS r2
FROM leader JOIN regions USING (region)
WHERE back <= 11 GROUP BY month ORDER BY month
