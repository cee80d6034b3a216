-- The best of the last twelve months per product line and region.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount,
        date_trunc('month', order_date)::DATE AS month,
        datediff('month', order_date, max(order_date) OVER ()) AS back,
        if(territory = 'NA', country || '-' || state, territory) AS region
    FROM order_lines
),
monthly AS (
    SELECT product_line, region, back, sum(amount) AS total
    FROM lines
    WHERE back BETWEEN 0 AND 11 AND product_line IS NOT NULL AND region IS NOT NULL GROUP BY ALL
),
grid AS (SELECT DISTINCT product_line, region, unnest(range(0, 12)) AS back FROM monthly),
series AS (
    SELECT product_line, region, back, coalesce(total, 0) AS total,
        ((SELECT max(month) FROM lines) - to_months(back::INT))::DATE AS month
    FROM grid LEFT JOIN monthly USING (product_line, region, back)
)
SELECT product_line, region, first(month ORDER BY total DESC, month) AS peak_month,
    strftime(peak_month, '%b-%Y') AS peak_label,
    max(total)::DOUBLE AS peak_revenue, sum(total)::DOUBLE AS total_revenue,
    if(peak_revenue > 0, 100 * sum(total) FILTER (back = 0) / peak_revenue, NULL) AS current_pct
FROM series GROUP BY product_line, region
