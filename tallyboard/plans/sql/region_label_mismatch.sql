-- Each product line's best regions beside its best country-based labels.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount,
        datediff('month', order_date, max(order_date) OVER ()) AS back,
        if(territory = 'NA', country || '-' || state, territory) AS region,
        if(territory = 'NA', country || '-' || state, country) AS place
    FROM order_lines
),
history AS (FROM lines WHERE back >= 2 AND product_line IS NOT NULL),
regions AS (
    SELECT product_line, region, coalesce(sum(amount), 0) AS total,
        row_number() OVER (PARTITION BY product_line ORDER BY total DESC, region) AS slot
    FROM history GROUP BY product_line, region QUALIFY slot <= 2
),
labels AS (
    SELECT product_line, place, coalesce(sum(amount), 0) AS total,
        row_number() OVER (PARTITION BY product_line ORDER BY total DESC, place) AS slot
    FROM history GROUP BY product_line, place QUALIFY slot <= 2
),
fitting AS (SELECT DISTINCT product_line, region, place, true AS fits FROM history)
SELECT product_line, slot, region, regions.total::DOUBLE AS region_revenue,
    place AS label, labels.total::DOUBLE AS label_revenue, fits IS TRUE AS label_fits
FROM regions FULL JOIN labels USING (product_line, slot)
LEFT JOIN fitting USING (product_line, region, place)
