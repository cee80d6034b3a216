-- Every request's best product lines, each worked out by itself from the order lines.
WITH lines AS (
    SELECT *,
        quantity_ordered * price_each::DECIMAL(24, 2) AS amount,
        date_trunc('month', order_date)::DATE AS month
    FROM order_lines
),
typed AS (
    SELECT request_id, account_id, territory,
        coalesce(top_k, 3) AS k, coalesce(lag_months, 2) AS lag,
        report_month SIMILAR TO '[A-Za-z]{3}-[1-9][0-9]{3}' AS is_label,
        if(is_label, try_strptime(report_month, '%b-%Y'), NULL) AS named,
        k >= 1 AND lag >= 0 AND (report_month IS NULL OR named IS NOT NULL) AS is_valid
    FROM report_requests
),
requests AS (
    SELECT *,
        if(is_valid, coalesce(named::DATE, (SELECT max(month) FROM lines)), NULL) AS anchor_month
    FROM typed
),
answers AS (
    SELECT request_id, product_line, coalesce(sum(amount), 0) AS total,
        row_number() OVER (PARTITION BY request_id ORDER BY total DESC, product_line) AS slot
    FROM requests JOIN lines
        ON datediff('month', month, anchor_month) >= lag
        AND (requests.account_id IS NULL OR requests.account_id = lines.account_id)
        AND (requests.territory IS NULL OR requests.territory = lines.territory)
    WHERE product_line IS NOT NULL GROUP BY request_id, k, product_line QUALIFY slot <= k
)
SELECT request_id,
    CASE WHEN NOT is_valid THEN 'invalid' WHEN slot IS NULL THEN 'empty' ELSE 'ok' END AS status,
    anchor_month, slot, product_line, total::DOUBLE AS sale
FROM requests LEFT JOIN answers USING (request_id)
