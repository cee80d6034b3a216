-- The state that its newest change gives each line.
WITH winners AS (
    FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT line_id, winners.change_id, winners.changed_at, winners.change_type = 'D' AS is_deleted,
    live.order_date, live.product_line, live.quantity_ordered,
    live.price_each::DOUBLE AS price_each, live.territory, live.country, live.state
FROM winners LEFT JOIN (FROM winners WHERE change_type <> 'D') AS live USING (line_id)
