SELECT * FROM src_customer
QUALIFY row_number() OVER (PARTITION BY c_custkey ORDER BY load_date DESC, c_name NULLS LAST, c_address NULLS LAST, c_nationkey NULLS LAST, c_phone NULLS LAST, c_acctbal NULLS LAST, c_mktsegment NULLS LAST, c_comment NULLS LAST) = 1
