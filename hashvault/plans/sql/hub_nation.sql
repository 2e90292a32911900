SELECT nation_pk, nation_key, load_date, record_source FROM (
    SELECT nation_pk AS nation_pk, customer_nation_key AS nation_key, load_date, 'TPCH-ORDERS' AS record_source, 0 AS src_rank FROM ({stg_orders}) WHERE customer_nation_key IS NOT NULL
    UNION ALL
    SELECT nation_pk AS nation_pk, supplier_nation_key AS nation_key, load_date, 'TPCH-INVENTORY' AS record_source, 1 AS src_rank FROM ({stg_inventory}) WHERE supplier_nation_key IS NOT NULL
) QUALIFY row_number() OVER (PARTITION BY nation_pk ORDER BY load_date, src_rank, nation_key) = 1
