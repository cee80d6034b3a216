-- The slope of log quantity on log price, both taken from their article's mean.
WITH centred AS (
    SELECT product_line, product_code,
        ln(price_each) - avg(ln(price_each)) OVER article AS x,
        ln(quantity_ordered) - avg(ln(quantity_ordered)) OVER article AS y,
        price_each > min(price_each) OVER article AS is_dearer
    FROM order_lines
    WHERE product_line IS NOT NULL AND product_code IS NOT NULL
        AND quantity_ordered > 0 AND price_each > 0
    WINDOW article AS (PARTITION BY product_line, product_code)
)
SELECT product_line, count(*) AS row_count, count(DISTINCT product_code) AS codes,
    if(bool_or(is_dearer), round(sum(x * y) / sum(x * x), 6), NULL) AS elasticity
FROM centred GROUP BY product_line
