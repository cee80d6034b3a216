-- Rows and revenue per month, product line and region.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount,
        date_trunc('month', order_date)::DATE AS month,
        if(territory = 'NA', country || '-' || state, territory) AS region
    FROM order_lines
)
SELECT month, product_line, region, count(*) AS row_count, sum(amount)::DOUBLE AS revenue
FROM lines WHERE month IS NOT NULL GROUP BY ALL
