-- The seven report columns.
SELECT order_date, product_line, quantity_ordered, price_each::DOUBLE AS price_each,
    territory, country, state
FROM order_lines
