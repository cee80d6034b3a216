-- Lines updated or cancelled within 168 hours of loading.
WITH changes AS (SELECT DISTINCT * FROM order_changes WHERE change_type IN ('U', 'D'))
SELECT line_id, change_id, change_type, loaded_at, changed_at,
    (line.quantity_ordered * line.price_each::DECIMAL(24, 2))::DOUBLE AS old_revenue,
    if(change_type = 'D', 0, changes.quantity_ordered * changes.price_each::DECIMAL(24, 2))::DOUBLE
        AS new_revenue
FROM order_lines AS line JOIN changes USING (line_id)
WHERE changed_at BETWEEN loaded_at AND loaded_at + INTERVAL 168 HOUR
