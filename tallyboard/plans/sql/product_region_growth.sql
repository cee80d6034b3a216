-- Monthly, three-month and yearly growth per product line and region.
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
    WHERE back BETWEEN 0 AND 23 AND product_line IS NOT NULL AND region IS NOT NULL GROUP BY ALL
),
grid AS (SELECT DISTINCT product_line, region, unnest(range(0, 24)) AS back FROM monthly),
series AS (
    SELECT product_line, region, back, coalesce(total, 0) AS total,
        ((SELECT max(month) FROM lines) - to_months(back::INT))::DATE AS month
    FROM grid LEFT JOIN monthly USING (product_line, region, back)
),
bases AS (
    SELECT *, lag(total) OVER pair AS prior, lag(total, 12) OVER pair AS year_ago,
        sum(total) OVER (pair ROWS 2 PRECEDING) AS recent,
        sum(total) OVER (pair ROWS BETWEEN 5 PRECEDING AND 3 PRECEDING) AS earlier
    FROM series WINDOW pair AS (PARTITION BY product_line, region ORDER BY month)
)
SELECT product_line, region, month, total::DOUBLE AS revenue,
    coalesce(round((total - prior) * 1000000 / nullif(prior * 100, 0)), 0) / 100 AS month_growth,
    coalesce(round((recent - earlier) * 1000000 / nullif(earlier * 100, 0)), 0) / 100
        AS block_growth,
    coalesce(round((total - year_ago) * 1000000 / nullif(year_ago * 100, 0)), 0) / 100
        AS year_growth
FROM bases WHERE back <= 11
