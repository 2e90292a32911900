SELECT supplier_pk, supplierkey, load_date, record_source FROM (
    SELECT supplier_pk AS supplier_pk, supplierkey AS supplierkey, load_date, 'TPCH-ORDERS' AS record_source, 0 AS src_rank FROM ({stg_orders}) WHERE supplierkey IS NOT NULL
    UNION ALL
    SELECT supplier_pk AS supplier_pk, supplierkey AS supplierkey, load_date, 'TPCH-INVENTORY' AS record_source, 1 AS src_rank FROM ({stg_inventory}) WHERE supplierkey IS NOT NULL
) QUALIFY row_number() OVER (PARTITION BY supplier_pk ORDER BY load_date, src_rank, supplierkey) = 1
