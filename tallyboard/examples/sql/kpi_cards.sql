-- Name and revenue cards of the three best countries.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount
    FROM order_lines
),
best AS (
    SELECT country, sum(amount) AS sale,
        row_number() OVER (ORDER BY sale DESC, country) AS slot
    FROM lines GROUP BY country QUALIFY slot <= 3
)
SELECT 'market' AS card, slot, unnest(['country', 'sale']) AS field,
    unnest([country, format('${:,}', round(sale)::HUGEINT)]) AS text
FROM best
