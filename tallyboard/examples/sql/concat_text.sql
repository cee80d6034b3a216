-- Every order line as text.
SELECT line_id, quantity_ordered || ' x ' || product_line AS text FROM order_lines
