-- Rows and revenue per validation rule.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount
    FROM order_lines
),
checks AS (
    SELECT amount,
        order_date IS NULL AS no_date,
        (order_date > loaded_at::DATE) IS TRUE AS future_date,
        coalesce(product_line, '') SIMILAR TO ' *' AS no_product,
        amount IS NULL AS no_amount,
        territory IS NULL OR country IS NULL OR (territory = 'NA' AND state IS NULL) AS no_region,
        NOT (no_date OR future_date OR no_product OR no_amount OR no_region) AS passed
    FROM lines
),
hits AS (FROM checks UNPIVOT (applies FOR rule IN (* EXCLUDE (amount))) WHERE applies),
rules AS (
    SELECT unnest(['no_date', 'future_date', 'no_product', 'no_amount', 'no_region', 'passed'])
        AS rule
)
SELECT rule, count(applies) AS row_count, coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM rules LEFT JOIN hits USING (rule) GROUP BY rule
