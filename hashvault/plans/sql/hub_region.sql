SELECT region_pk, region_key, load_date, record_source FROM (
    SELECT region_pk AS region_pk, customer_region_key AS region_key, load_date, 'TPCH-ORDERS' AS record_source, 0 AS src_rank FROM ({stg_orders}) WHERE customer_region_key IS NOT NULL
    UNION ALL
    SELECT region_pk AS region_pk, supplier_region_key AS region_key, load_date, 'TPCH-INVENTORY' AS record_source, 1 AS src_rank FROM ({stg_inventory}) WHERE supplier_region_key IS NOT NULL
) QUALIFY row_number() OVER (PARTITION BY region_pk ORDER BY load_date, src_rank, region_key) = 1
