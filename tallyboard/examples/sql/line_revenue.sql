-- The revenue of every order line.
SELECT line_id, (quantity_ordered * price_each::DECIMAL(24, 2))::DOUBLE AS revenue FROM order_lines
