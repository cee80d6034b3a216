-- All-time revenue per region.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount,
        if(territory = 'NA', country || '-' || state, territory) AS region
    FROM order_lines
)
SELECT region, sum(amount)::DOUBLE AS sale FROM lines GROUP BY ALL
