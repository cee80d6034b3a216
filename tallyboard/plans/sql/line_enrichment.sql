-- Every order line with its revenue, regions, month and report periods.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount,
        datediff('month', order_date, max(order_date) OVER ()) AS back,
        if(territory = 'NA', country || '-' || state, territory) AS region,
        if(territory = 'NA', country || '-' || state, country) AS place
    FROM order_lines
)
SELECT line_id, amount::DOUBLE AS revenue,
    region AS region_by_territory, place AS region_by_country,
    strftime(order_date, '%Y%m')::BIGINT AS month_key, strftime(order_date, '%b-%Y') AS date_col,
    back AS months_back, (back = 0) IS TRUE AS in_current,
    (back <= 11) IS TRUE AS in_trailing, (back >= 2) IS TRUE AS in_history
FROM lines
