-- The order lines with each changed line replaced by its newest change.
WITH winners AS (
    FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY changed_at DESC, change_id DESC) = 1
),
merged AS (
    FROM order_lines ANTI JOIN winners USING (line_id)
    UNION ALL BY NAME
    FROM winners WHERE change_type <> 'D'
)
SELECT line_id, order_date, product_line, quantity_ordered, price_each::DOUBLE AS price_each,
    territory, country, state, change_id
FROM merged
