SELECT link_customer_nation_pk, customer_pk, nation_pk, load_date, record_source FROM (
    SELECT link_customer_nation_pk, customer_pk, nation_pk, load_date, 'TPCH-ORDERS' AS record_source, 0 AS src_rank FROM ({stg_orders}) WHERE customerkey IS NOT NULL AND customer_nation_key IS NOT NULL
) QUALIFY row_number() OVER (PARTITION BY link_customer_nation_pk ORDER BY load_date, src_rank, customer_pk, nation_pk) = 1
