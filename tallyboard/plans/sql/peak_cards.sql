-- Best-month cards for the best product line's two best regions.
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
),
cells AS (
    SELECT month, slot, sum(amount) AS revenue
    FROM leader JOIN regions USING (region) WHERE back <= 11 GROUP BY ALL
),
axis AS (SELECT month, row_number() OVER (ORDER BY month) AS position FROM cells GROUP BY month),
bars AS (
    SELECT position, strftime(month, '%b-%Y') AS category, slot, region,
        coalesce(revenue, 0) AS value
    FROM (SELECT *, unnest(range(1, 3)) AS slot FROM axis)
    JOIN regions USING (slot) LEFT JOIN cells USING (month, slot)
),
peaks AS (FROM bars QUALIFY row_number() OVER (PARTITION BY slot ORDER BY value DESC, position) = 1)
SELECT 'best_month' AS card, slot, unnest(['date', 'sales']) AS field,
    unnest([category, format('{:,}', round_even(value, 0)::HUGEINT)]) AS text
FROM peaks
