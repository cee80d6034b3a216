-- Revenue by account and ultimate owner, walking down from the owners.
WITH RECURSIVE lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount
    FROM order_lines
),
owned AS (
    SELECT account_id, account_id AS group_id, 0::BIGINT AS depth
    FROM buyer_accounts AS child
    WHERE NOT EXISTS (FROM buyer_accounts WHERE account_id = child.parent_account_id)
    UNION ALL
    SELECT child.account_id, group_id, depth + 1
    FROM buyer_accounts AS child JOIN owned ON child.parent_account_id = owned.account_id
),
totals AS (
    SELECT account_id, coalesce(sum(amount), 0) AS total
    FROM buyer_accounts LEFT JOIN lines USING (account_id) GROUP BY account_id
)
SELECT account_id, group_id, depth, total::DOUBLE AS own_revenue,
    if(group_id IS NULL, NULL, sum(total) OVER (PARTITION BY group_id))::DOUBLE AS group_revenue
FROM totals LEFT JOIN owned USING (account_id)
