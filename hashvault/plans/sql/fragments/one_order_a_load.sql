SELECT * FROM src_orders
QUALIFY row_number() OVER (PARTITION BY o_orderkey, load_date ORDER BY
    o_custkey NULLS LAST, o_orderstatus NULLS LAST, o_totalprice NULLS LAST, o_orderdate NULLS LAST,
    o_orderpriority NULLS LAST, o_clerk NULLS LAST, o_shippriority NULLS LAST, o_comment NULLS LAST) = 1
