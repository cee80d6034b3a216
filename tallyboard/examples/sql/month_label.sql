-- Every order date with its month's label.
SELECT DISTINCT order_date, strftime(order_date, '%b-%Y') AS date_col FROM order_lines
