-- The six best countries and their shares of that list.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount
    FROM order_lines
),
best AS (
    SELECT country, sum(amount) AS sale,
        row_number() OVER (ORDER BY sale DESC, country) AS slot
    FROM lines GROUP BY country QUALIFY slot <= 6
)
SELECT country, sale::DOUBLE AS sale, slot,
    round_even(sale * 10000 / nullif(sum(sale) OVER () * 100, 0), 0)::BIGINT AS share
FROM best
