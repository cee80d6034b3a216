-- Every account's six best product lines and their shares.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount,
        datediff('month', order_date, max(order_date) OVER ()) AS back
    FROM order_lines
),
best AS (
    SELECT account_id, product_line, coalesce(sum(amount), 0) AS total,
        row_number() OVER (PARTITION BY account_id ORDER BY total DESC, product_line) AS slot
    FROM lines WHERE back >= 2 AND account_id IS NOT NULL AND product_line IS NOT NULL
    GROUP BY account_id, product_line QUALIFY slot <= 6
)
SELECT account_id, slot, product_line, total::DOUBLE AS sale,
    round_even(total * 10000 / nullif(sum(total) OVER account * 100, 0), 0)::BIGINT AS share
FROM best WINDOW account AS (PARTITION BY account_id)
