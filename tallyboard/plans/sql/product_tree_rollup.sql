-- Twelve months of revenue for every node of the product hierarchy.
WITH RECURSIVE lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount,
        date_trunc('month', order_date)::DATE AS month,
        datediff('month', order_date, max(order_date) OVER ()) AS back
    FROM order_lines
),
covers AS (
    SELECT node_name, node_name AS product_line FROM product_tree
    UNION
    SELECT covers.node_name, child.node_name
    FROM covers JOIN product_tree AS child ON child.parent_name = covers.product_line
)
SELECT node_name, month, count(DISTINCT product_line) AS product_lines,
    coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM lines JOIN covers USING (product_line) WHERE back <= 11 GROUP BY ALL
