-- Every export record with its verdict and, if accepted, its typed values.
WITH records AS (
    SELECT record_id, raw_text || ',' AS text,
        regexp_extract_all(text, '("(?:[^"]|"")*"|[^",\r\n]*),', 1) AS parts
    FROM order_exports
    WHERE raw_text NOT IN (
        '', 'order_date,product_line,quantity_ordered,price_each,territory,country,state'
    )
),
judged AS (
    SELECT record_id,
        [nullif(if(p[1] = '"', replace(p[2:-2], '""', '"'), p), '') FOR p IN parts] AS f,
        CASE
            WHEN len(parts) <> 7 OR array_to_string(parts, ',') || ',' <> text THEN 'shape'
            WHEN f[1] IS NOT NULL AND NOT (
                f[1] SIMILAR TO '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?'
                AND (try_cast(f[1][:10] AS DATE) >= DATE '0001-01-01') IS TRUE
            ) THEN 'date'
            WHEN NOT f[3] SIMILAR TO '-?\d{1,9}' THEN 'quantity'
            WHEN NOT f[4] SIMILAR TO '-?\d{1,10}(\.\d\d?)?' THEN 'price'
            ELSE 'ok'
        END AS verdict,
        if(verdict = 'ok', f, NULL) AS v
    FROM records
)
SELECT record_id, verdict, v[1][:10]::DATE AS order_date, v[2] AS product_line,
    v[3]::INT AS quantity_ordered, v[4]::DOUBLE AS price_each,
    v[5] AS territory, v[6] AS country, v[7] AS state
FROM judged
