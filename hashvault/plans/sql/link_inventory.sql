SELECT inventory_pk, supplier_pk, part_pk, load_date, record_source FROM (
    SELECT inventory_pk, supplier_pk, part_pk, load_date, 'TPCH-INVENTORY' AS record_source, 0 AS src_rank FROM ({stg_inventory}) WHERE partkey IS NOT NULL AND supplierkey IS NOT NULL
) QUALIFY row_number() OVER (PARTITION BY inventory_pk ORDER BY load_date, src_rank, supplier_pk, part_pk) = 1
