SELECT lineitem_pk, orderkey, linenumber, load_date, record_source FROM (
    SELECT lineitem_pk AS lineitem_pk, orderkey AS orderkey, linenumber AS linenumber, load_date, 'TPCH-ORDERS' AS record_source, 0 AS src_rank FROM ({stg_orders}) WHERE orderkey IS NOT NULL AND linenumber IS NOT NULL
) QUALIFY row_number() OVER (PARTITION BY lineitem_pk ORDER BY load_date, src_rank, orderkey, linenumber) = 1
