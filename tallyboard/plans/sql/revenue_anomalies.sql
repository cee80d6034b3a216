-- Months more than five spreads away from the median of the twelve before.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount,
        date_trunc('month', order_date)::DATE AS month,
        datediff('month', order_date, max(order_date) OVER ()) AS back
    FROM order_lines
),
monthly AS (
    SELECT product_line, territory, back, sum(amount) AS total
    FROM lines
    WHERE back BETWEEN 1 AND 24 AND product_line IS NOT NULL AND territory IS NOT NULL GROUP BY ALL
),
grid AS (SELECT DISTINCT product_line, territory, unnest(range(1, 25)) AS back FROM monthly),
series AS (
    SELECT product_line, territory, back, coalesce(total, 0) AS total,
        ((SELECT max(month) FROM lines) - to_months(back::INT))::DATE AS month
    FROM grid LEFT JOIN monthly USING (product_line, territory, back)
),
windows AS (
    SELECT *, list((total * 100)::DOUBLE) OVER year_before AS cents
    FROM series
    WINDOW year_before AS (
        PARTITION BY product_line, territory ORDER BY month
        ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING
    )
    QUALIFY back <= 12
),
middles AS (SELECT *, list_median(cents) AS middle FROM windows),
spreads AS (SELECT *, list_median([abs(c - middle) FOR c IN cents]) AS width FROM middles)
SELECT product_line, territory, month, total::DOUBLE AS revenue,
    middle / 100 AS usual, width / 100 AS spread, (total * 100 - middle) / width AS score
FROM spreads WHERE width > 0 AND abs(total * 100 - middle) > 5 * width
