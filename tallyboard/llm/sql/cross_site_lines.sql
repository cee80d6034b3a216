WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, source, string_split(text, chr(10)) AS lines
    FROM documents
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS bare
    FROM (SELECT row_id, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
          FROM numbered)
), boilerplate AS (
    SELECT bare FROM lines WHERE bare <> '' GROUP BY bare HAVING count(DISTINCT source) >= 5
), kept AS (
    SELECT row_id, string_agg(line, chr(10) ORDER BY place) AS text, count(*) AS n_kept
    FROM lines ANTI JOIN boilerplate USING (bare)
    GROUP BY row_id
)
SELECT doc_id, source, CASE WHEN lines IS NOT NULL THEN coalesce(text, '') END AS text,
       coalesce(len(lines), 0) - coalesce(n_kept, 0) AS n_removed
FROM numbered LEFT JOIN kept USING (row_id)
