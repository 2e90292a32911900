SELECT * FROM src_partsupp
QUALIFY row_number() OVER (PARTITION BY ps_partkey, ps_suppkey, load_date ORDER BY
    ps_availqty NULLS LAST, ps_supplycost NULLS LAST, ps_comment NULLS LAST) = 1
