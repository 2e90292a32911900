SELECT order_customer_pk, customer_pk, order_pk, load_date, record_source FROM (
    SELECT order_customer_pk, customer_pk, order_pk, load_date, 'TPCH-ORDERS' AS record_source, 0 AS src_rank FROM ({stg_orders}) WHERE customerkey IS NOT NULL AND orderkey IS NOT NULL
) QUALIFY row_number() OVER (PARTITION BY order_customer_pk ORDER BY load_date, src_rank, customer_pk, order_pk) = 1
