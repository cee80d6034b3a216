-- Twelve months of revenue by region.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount,
        date_trunc('month', order_date)::DATE AS month,
        datediff('month', order_date, max(order_date) OVER ()) AS back,
        if(territory = 'NA', country || '-' || state, territory) AS region
    FROM order_lines
)
SELECT region, strftime(month, '%Y%m')::BIGINT AS month_key, strftime(month, '%b-%Y') AS date_col,
    sum(amount)::DOUBLE AS revenue
FROM lines WHERE back <= 11 GROUP BY region, month
