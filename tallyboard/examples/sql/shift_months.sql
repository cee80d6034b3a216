-- Every order date with the same day a month earlier.
SELECT DISTINCT order_date, (order_date - INTERVAL 1 MONTH)::DATE AS month_earlier FROM order_lines
