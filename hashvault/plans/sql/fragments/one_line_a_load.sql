SELECT * FROM src_lineitem
QUALIFY row_number() OVER (PARTITION BY l_orderkey, l_linenumber, load_date ORDER BY
    l_partkey NULLS LAST, l_suppkey NULLS LAST, l_quantity NULLS LAST, l_extendedprice NULLS LAST,
    l_discount NULLS LAST, l_tax NULLS LAST, l_returnflag NULLS LAST, l_linestatus NULLS LAST,
    l_shipdate NULLS LAST, l_commitdate NULLS LAST, l_receiptdate NULLS LAST, l_shipinstruct NULLS LAST,
    l_shipmode NULLS LAST, l_comment NULLS LAST) = 1
