-- The lines of every well-formed order message, with the buyer's place.
WITH messages AS (
    SELECT DISTINCT message_id, account_id, if(json_valid(payload), payload, NULL) AS body
    FROM order_messages
),
orders AS (
    SELECT message_id, account_id, (body ->> '$.order_date') AS written,
        try_cast(written AS DATE) AS order_date, json_extract(body, '$.lines[*]') AS items
    FROM messages
    WHERE json_type(body, '$.lines') = 'ARRAY'
        AND (written IS NULL OR (written SIMILAR TO '\d{4}-\d\d-\d\d' AND year(order_date) > 0))
),
items AS (SELECT *, generate_subscripts(items, 1) AS line_no, unnest(items) AS item FROM orders),
typed AS (
    SELECT message_id, line_no, account_id, order_date,
        (item ->> '$.product_line') AS product_line,
        try_cast(item ->> '$.quantity_ordered' AS INT) AS quantity_ordered,
        try_cast(item ->> '$.price_each' AS DOUBLE) AS price_each
    FROM items
    QUALIFY bool_and(
        json_type(item) = 'OBJECT'
        AND coalesce(json_type(item, '$.product_line'), 'NULL') IN ('NULL', 'VARCHAR')
        AND coalesce(json_type(item, '$.price_each'), 'NULL') SIMILAR TO 'NULL|U?BIGINT|DOUBLE'
        AND (
            (item ->> '$.quantity_ordered') IS NULL
            OR (json_type(item, '$.quantity_ordered') LIKE '%INT' AND quantity_ordered IS NOT NULL)
        )
    ) OVER (PARTITION BY message_id)
)
SELECT typed.*, territory, country, state FROM typed LEFT JOIN buyer_accounts USING (account_id)
