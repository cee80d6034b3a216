-- Distinct places, flagging those outside their country's main territory.
WITH main AS (
    SELECT country, territory AS main_territory
    FROM order_lines WHERE territory IS NOT NULL GROUP BY country, territory
    QUALIFY row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, territory) = 1
)
SELECT territory, country, state, count(*) AS row_count,
    min(order_date) AS first_date, max(order_date) AS last_date, main_territory,
    main_territory IS NOT NULL AND territory IS DISTINCT FROM main_territory AS is_stray
FROM order_lines LEFT JOIN main USING (country) GROUP BY ALL
