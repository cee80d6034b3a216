-- The figures behind the ten datasets of a refresh.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount,
        date_trunc('month', order_date)::DATE AS month,
        datediff('month', order_date, max(order_date) OVER ()) AS back,
        if(territory = 'NA', country || '-' || state, territory) AS region,
        if(territory = 'NA', country || '-' || state, country) AS place
    FROM order_lines
),
best AS (
    SELECT product_line, sum(amount) AS sale,
        row_number() OVER (ORDER BY sale DESC, product_line) AS slot
    FROM lines WHERE back >= 2 GROUP BY product_line QUALIFY slot <= 6
),
latest AS (
    SELECT product_line, sum(amount) AS sale,
        row_number() OVER (ORDER BY sale DESC, product_line) AS slot
    FROM lines WHERE back = 0 GROUP BY product_line QUALIFY slot <= 3
),
leader AS (SELECT lines.* FROM lines JOIN best USING (product_line) WHERE slot = 1),
regions AS (
    SELECT region, sum(amount) AS sale,
        row_number() OVER (ORDER BY sale DESC, region) AS slot
    FROM leader WHERE back >= 2 GROUP BY region QUALIFY slot <= 2
),
places AS (
    SELECT place, sum(amount) AS sale,
        row_number() OVER (ORDER BY sale DESC, place) AS slot
    FROM leader WHERE back >= 2 GROUP BY place QUALIFY slot <= 2
)
SELECT 'mix' AS report, slot, product_line AS name, NULL::DATE AS month, sale::DOUBLE AS revenue
FROM best
UNION ALL
SELECT 'trend', slot, product_line, month, sum(amount)
FROM lines JOIN best USING (product_line) WHERE back <= 11 GROUP BY ALL
UNION ALL
SELECT 'scorecard', slot, product_line, month, sum(amount)
FROM lines JOIN latest USING (product_line) WHERE back <= 5 GROUP BY ALL
UNION ALL
SELECT 'regions', slot, region, month, sum(amount)
FROM leader JOIN regions USING (region) WHERE back <= 11 GROUP BY ALL
UNION ALL
SELECT 'region_names', slot, place, NULL, sale FROM places
