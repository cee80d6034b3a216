-- The normalised orders totalled by month, product line and region.
SELECT date_trunc('month', o_orderdate)::DATE AS month, p_brand AS product_line,
    if(r_name IN ('AMERICA', 'NA'), n_name || '-' || c_mktsegment, r_name) AS region,
    count(*) AS row_count,
    sum(
        try_cast(trunc(l_quantity) AS INT)
        * try_cast(p_retailprice::VARCHAR AS DECIMAL(12, 2))::DECIMAL(24, 2)
    )::DOUBLE AS revenue
FROM lineitem
JOIN orders ON l_orderkey = o_orderkey
JOIN part ON l_partkey = p_partkey
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
GROUP BY ALL
