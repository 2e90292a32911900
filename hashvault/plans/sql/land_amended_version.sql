SELECT c_custkey, c_name, c_address || ' - UPDATED' AS c_address, c_nationkey, c_phone, c_acctbal,
       c_mktsegment, 'Modified on 1999-01-02' AS c_comment, DATE '1999-01-02' AS load_date
FROM src_customer WHERE c_custkey % 97 = 0
QUALIFY row_number() OVER (PARTITION BY c_custkey ORDER BY load_date DESC, c_name NULLS LAST, c_address NULLS LAST, c_nationkey NULLS LAST, c_phone NULLS LAST, c_acctbal NULLS LAST, c_mktsegment NULLS LAST, c_comment NULLS LAST) = 1
