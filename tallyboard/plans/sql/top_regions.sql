-- The best product line's two best states or countries.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount,
        datediff('month', order_date, max(order_date) OVER ()) AS back,
        if(territory = 'NA', country || '-' || state, country) AS place
    FROM order_lines
),
best AS (
    SELECT product_line, sum(amount) AS sale,
        row_number() OVER (ORDER BY sale DESC, product_line) AS slot
    FROM lines WHERE back >= 2 GROUP BY product_line QUALIFY slot <= 1
),
leader AS (SELECT * FROM lines SEMI JOIN best USING (product_line)),
places AS (
    SELECT place, sum(amount) AS sale,
        row_number() OVER (ORDER BY sale DESC, place) AS slot
    FROM leader WHERE back >= 2 GROUP BY place QUALIFY slot <= 2
)
SELECT slot, place AS region FROM places ORDER BY slot
