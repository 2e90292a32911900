SELECT link_supplier_nation_pk, supplier_pk, nation_pk, load_date, record_source FROM (
    SELECT link_supplier_nation_pk, supplier_pk, nation_pk, load_date, 'TPCH-INVENTORY' AS record_source, 0 AS src_rank FROM ({stg_inventory}) WHERE supplierkey IS NOT NULL AND supplier_nation_key IS NOT NULL
) QUALIFY row_number() OVER (PARTITION BY link_supplier_nation_pk ORDER BY load_date, src_rank, supplier_pk, nation_pk) = 1
