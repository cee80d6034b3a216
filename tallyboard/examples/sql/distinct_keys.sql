-- Every spelling of a product line.
SELECT DISTINCT product_line FROM order_lines
