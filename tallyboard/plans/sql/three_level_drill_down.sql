-- Every product line, its two best regions and their three biggest buyers.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount,
        datediff('month', order_date, max(order_date) OVER ()) AS back,
        if(territory = 'NA', country || '-' || state, territory) AS region
    FROM order_lines
),
history AS (FROM lines WHERE back >= 2 AND product_line IS NOT NULL),
products AS (
    SELECT product_line, coalesce(sum(amount), 0) AS total,
        row_number() OVER (ORDER BY total DESC, product_line) AS product_slot
    FROM history GROUP BY product_line
),
regions AS (
    SELECT product_line, region, coalesce(sum(amount), 0) AS total,
        row_number() OVER (PARTITION BY product_line ORDER BY total DESC, region) AS region_slot
    FROM history WHERE region IS NOT NULL GROUP BY product_line, region QUALIFY region_slot <= 2
),
buyers AS (
    SELECT product_line, region, account_id, coalesce(sum(amount), 0) AS total,
        row_number() OVER (PARTITION BY product_line, region ORDER BY total DESC, account_id)
            AS account_slot
    FROM history WHERE account_id IS NOT NULL
    GROUP BY product_line, region, account_id QUALIFY account_slot <= 3
)
SELECT product_slot, product_line, products.total::DOUBLE AS product_revenue,
    region_slot, region, regions.total::DOUBLE AS region_revenue,
    account_slot, account_id, buyers.total::DOUBLE AS account_revenue
FROM products JOIN regions USING (product_line) JOIN buyers USING (product_line, region)
