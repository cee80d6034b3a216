-- Every order date with its month as yyyymm.
SELECT DISTINCT order_date, strftime(order_date, '%Y%m')::BIGINT AS month_key FROM order_lines
