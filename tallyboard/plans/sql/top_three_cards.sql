-- Name and latest-month sales cards of the three best product lines.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount,
        date_trunc('month', order_date)::DATE AS month,
        datediff('month', order_date, max(order_date) OVER ()) AS back
    FROM order_lines
),
best AS (
    SELECT product_line, sum(amount) AS sale,
        row_number() OVER (ORDER BY sale DESC, product_line) AS slot
    FROM lines WHERE back >= 2 GROUP BY product_line QUALIFY slot <= 3
),
shown AS (SELECT slot, month, amount FROM lines JOIN best USING (product_line) WHERE back <= 11),
last_month AS (SELECT * FROM shown QUALIFY month = max(month) OVER ()),
cards AS (
    SELECT slot, product_line, round_even(coalesce(sum(amount), 0), 0)::HUGEINT AS sales
    FROM best LEFT JOIN last_month USING (slot)
    WHERE EXISTS (FROM shown) GROUP BY ALL
)
SELECT 'product' AS card, slot, unnest(['name', 'sales']) AS field,
    unnest([product_line, format('{:,}', sales)]) AS text
FROM cards
