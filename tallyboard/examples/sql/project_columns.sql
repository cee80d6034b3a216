-- The report columns with the quantity renamed and the region added.
WITH lines AS (
    SELECT *,
        if(territory = 'NA', country || '-' || state, territory) AS region
    FROM order_lines
)
SELECT order_date, product_line, quantity_ordered AS units, price_each::DOUBLE AS price_each,
    territory, country, state, region
FROM lines
