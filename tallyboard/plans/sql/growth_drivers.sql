-- The ten product and region pairs that rose most, and the ten that fell most.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount,
        datediff('month', order_date, max(order_date) OVER ()) AS back,
        if(territory = 'NA', country || '-' || state, territory) AS region
    FROM order_lines
),
pairs AS (
    SELECT product_line, region,
        coalesce(sum(amount) FILTER (back = 1), 0) AS old,
        coalesce(sum(amount) FILTER (back = 0), 0) AS new
    FROM lines GROUP BY ALL
)
SELECT if(new > old, 'up', 'down') AS direction,
    row_number() OVER (PARTITION BY new > old ORDER BY abs(new - old) DESC, product_line, region)
        AS slot,
    product_line, region, old::DOUBLE AS previous_revenue, new::DOUBLE AS current_revenue,
    (new - old)::DOUBLE AS difference,
    100 * difference / (SELECT nullif(sum(old), 0) FROM pairs) AS points
FROM pairs WHERE new <> old QUALIFY slot <= 10
