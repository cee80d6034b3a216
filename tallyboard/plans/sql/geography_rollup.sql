-- Twelve months of revenue at four levels, with shares of the level above.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount,
        date_trunc('month', order_date)::DATE AS month,
        datediff('month', order_date, max(order_date) OVER ()) AS back
    FROM order_lines
),
totals AS (
    SELECT month, (3 - bit_count(grouping(territory, country, state)))::BIGINT AS level,
        territory, country, state,
        count(*) AS row_count, coalesce(sum(amount), 0)::DOUBLE AS revenue
    FROM lines WHERE back <= 11 GROUP BY month, ROLLUP (territory, country, state)
)
SELECT own.*, 100 * own.revenue / nullif(above.revenue, 0) AS parent_share
FROM totals AS own LEFT JOIN totals AS above
    ON above.month = own.month AND above.level = own.level - 1
    AND above.territory IS NOT DISTINCT FROM if(own.level > 1, own.territory, NULL)
    AND above.country IS NOT DISTINCT FROM if(own.level > 2, own.country, NULL)
