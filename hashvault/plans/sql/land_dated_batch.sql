WITH chosen AS (
    SELECT o_orderkey FROM (SELECT DISTINCT * FROM src_orders WHERE o_orderdate = DATE '1995-06-17')
    GROUP BY o_orderkey ORDER BY o_orderkey LIMIT 100
),
lines AS (SELECT DISTINCT l_orderkey, l_linenumber FROM src_lineitem WHERE l_orderkey IN (SELECT o_orderkey FROM chosen))
SELECT 'order' AS row_kind, o_orderkey AS orderkey, CAST(NULL AS INTEGER) AS linenumber, DATE '1999-01-02' AS load_date FROM chosen
UNION ALL
SELECT 'line', l_orderkey, l_linenumber, DATE '1999-01-02' FROM lines
