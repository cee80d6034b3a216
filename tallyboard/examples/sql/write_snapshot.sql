-- Monthly revenue per country.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount,
        date_trunc('month', order_date)::DATE AS month
    FROM order_lines
)
SELECT month, country, sum(amount)::DOUBLE AS revenue FROM lines GROUP BY ALL
