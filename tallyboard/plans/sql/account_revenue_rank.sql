-- Accounts ranked by history revenue, overall and in their home territory.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount,
        datediff('month', order_date, max(order_date) OVER ()) AS back
    FROM order_lines
),
totals AS (
    SELECT account_id, sum(amount) AS total
    FROM lines WHERE back >= 2 AND account_id IS NOT NULL GROUP BY account_id
)
SELECT account_id, territory, total::DOUBLE AS sale,
    rank() OVER (ORDER BY total DESC) AS overall_rank,
    rank() OVER (PARTITION BY territory ORDER BY total DESC) AS territory_rank
FROM totals LEFT JOIN buyer_accounts USING (account_id)
