-- Monthly product ranks per territory, and streaks in the top three.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount,
        date_trunc('month', order_date)::DATE AS month,
        datediff('month', order_date, max(order_date) OVER ()) AS back
    FROM order_lines
),
ranks AS (
    SELECT territory, month, back, product_line, coalesce(sum(amount), 0) AS total,
        rank() OVER (PARTITION BY territory, month ORDER BY total DESC) AS revenue_rank
    FROM lines WHERE month IS NOT NULL AND territory IS NOT NULL AND product_line IS NOT NULL
    GROUP BY territory, month, back, product_line
),
runs AS (
    SELECT *, back + row_number() OVER (
        PARTITION BY territory, product_line, revenue_rank <= 3 ORDER BY month
    ) AS run
    FROM ranks
),
prior AS (
    SELECT territory, product_line, back - 1 AS back, revenue_rank AS previous_rank FROM ranks
)
SELECT territory, month, product_line, total::DOUBLE AS revenue, revenue_rank, previous_rank,
    count(*) FILTER (revenue_rank <= 3) OVER (
        PARTITION BY territory, product_line, revenue_rank <= 3, run ORDER BY month
    ) AS leader_streak
FROM runs LEFT JOIN prior USING (territory, product_line, back)
