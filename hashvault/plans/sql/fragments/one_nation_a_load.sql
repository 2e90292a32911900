SELECT * FROM src_nation
QUALIFY row_number() OVER (PARTITION BY n_nationkey, load_date ORDER BY
    n_name NULLS LAST, n_regionkey NULLS LAST, n_comment NULLS LAST) = 1
