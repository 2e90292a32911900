WITH t AS (SELECT * FROM src_orders WHERE load_date <= DATE '1995-12-31'
           QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY load_date DESC, o_custkey NULLS LAST, o_orderstatus NULLS LAST, o_totalprice NULLS LAST, o_orderdate NULLS LAST, o_orderpriority NULLS LAST, o_clerk NULLS LAST, o_shippriority NULLS LAST, o_comment NULLS LAST) = 1),
     u AS (SELECT * FROM src_orders WHERE load_date > DATE '1995-12-31'
           QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY load_date DESC, o_custkey NULLS LAST, o_orderstatus NULLS LAST, o_totalprice NULLS LAST, o_orderdate NULLS LAST, o_orderpriority NULLS LAST, o_clerk NULLS LAST, o_shippriority NULLS LAST, o_comment NULLS LAST) = 1)
SELECT * FROM t WHERE o_orderkey NOT IN (SELECT o_orderkey FROM u)
UNION ALL SELECT * FROM u
