-- Every month's revenue of the three best countries.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount,
        date_trunc('month', order_date)::DATE AS month,
        datediff('month', order_date, max(order_date) OVER ()) AS back
    FROM order_lines
),
best AS (
    SELECT country, sum(amount) AS sale,
        row_number() OVER (ORDER BY sale DESC, country) AS slot
    FROM lines WHERE back >= 2 GROUP BY country QUALIFY slot <= 3
)
SELECT month, strftime(month, '%b-%Y') AS date_col,
    coalesce(sum(amount) FILTER (slot = 1), 0)::DOUBLE AS c1,
    coalesce(sum(amount) FILTER (slot = 2), 0)::DOUBLE AS c2,
    coalesce(sum(amount) FILTER (slot = 3), 0)::DOUBLE AS c3
FROM lines JOIN best USING (country) WHERE month IS NOT NULL GROUP BY month
