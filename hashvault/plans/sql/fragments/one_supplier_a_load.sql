SELECT * FROM src_supplier
QUALIFY row_number() OVER (PARTITION BY s_suppkey, load_date ORDER BY
    s_name NULLS LAST, s_address NULLS LAST, s_nationkey NULLS LAST, s_phone NULLS LAST, s_acctbal NULLS LAST,
    s_comment NULLS LAST) = 1
