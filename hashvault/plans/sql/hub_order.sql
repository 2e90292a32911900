SELECT order_pk, orderkey, load_date, record_source FROM (
    SELECT order_pk AS order_pk, orderkey AS orderkey, load_date, 'TPCH-ORDERS' AS record_source, 0 AS src_rank FROM ({stg_orders}) WHERE orderkey IS NOT NULL
) QUALIFY row_number() OVER (PARTITION BY order_pk ORDER BY load_date, src_rank, orderkey) = 1
