-- Every order line beside the latest order date.
SELECT line_id, order_date, max(order_date) OVER () AS anchor_date FROM order_lines
