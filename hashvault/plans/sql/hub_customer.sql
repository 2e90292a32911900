SELECT customer_pk, customerkey, load_date, record_source FROM (
    SELECT customer_pk AS customer_pk, customerkey AS customerkey, load_date, 'TPCH-ORDERS' AS record_source, 0 AS src_rank FROM ({stg_orders}) WHERE customerkey IS NOT NULL
) QUALIFY row_number() OVER (PARTITION BY customer_pk ORDER BY load_date, src_rank, customerkey) = 1
