-- Twelve months of revenue by region; a sample of a report that a user supplies in Spark SQL.
WITH period AS (
    SELECT add_months(trunc(max(order_date), 'month'), -11) AS first_day
    FROM order_lines
),
-- From here on, order_lines means the lines of that period and no longer the table.
order_lines AS (
    SELECT
        if(territory = 'NA', country || '-' || state, territory) AS region,
        trunc(order_date, 'month') AS month,
        quantity_ordered * price_each AS amount
    FROM order_lines
    WHERE order_date >= (SELECT first_day FROM period)
)
SELECT
    region,
    bigint(year(month) * 100 + month(month)) AS month_key,
    date_format(month, 'MMM-yyyy') AS date_col,
    sum(amount) AS revenue
FROM order_lines
GROUP BY region, month;
