-- Month and year to date against the same stretch of the ones before.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount
    FROM order_lines
),
ends AS (
    SELECT unnest(['mtd', 'previous_mtd', 'ytd', 'previous_ytd']) AS span,
        unnest(['month', 'month', 'year', 'year']) AS unit,
        max(order_date) - to_months(unnest([0, 1, 0, 12])) AS last_day
    FROM order_lines
),
totals AS (
    SELECT product_line,
        coalesce(sum(amount) FILTER (span = 'mtd'), 0) AS m1,
        coalesce(sum(amount) FILTER (span = 'previous_mtd'), 0) AS m0,
        coalesce(sum(amount) FILTER (span = 'ytd'), 0) AS y1,
        coalesce(sum(amount) FILTER (span = 'previous_ytd'), 0) AS y0
    FROM lines JOIN ends ON order_date BETWEEN date_trunc(unit, last_day) AND last_day
    GROUP BY product_line
)
SELECT product_line,
    m1::DOUBLE AS mtd, m0::DOUBLE AS previous_mtd,
    coalesce(round((m1 - m0) * 1000000 / nullif(m0 * 100, 0)), 0) / 100 AS mtd_growth,
    y1::DOUBLE AS ytd, y0::DOUBLE AS previous_ytd,
    coalesce(round((y1 - y0) * 1000000 / nullif(y0 * 100, 0)), 0) / 100 AS ytd_growth
FROM totals
