-- All product lines ranked, ignoring case and accents.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount,
        datediff('month', order_date, max(order_date) OVER ()) AS back
    FROM order_lines
),
spelled AS (
    SELECT product_line AS spelling, count(*) AS uses, coalesce(sum(amount), 0) AS total
    FROM lines WHERE back >= 2 AND product_line IS NOT NULL GROUP BY product_line
),
products AS (
    SELECT first(spelling ORDER BY uses DESC, spelling) AS product_line,
        count(*) AS spellings, sum(total) AS total
    FROM spelled GROUP BY lower(strip_accents(spelling))
)
SELECT row_number() OVER (ORDER BY total DESC, product_line) AS slot,
    product_line, spellings, total::DOUBLE AS sale
FROM products
