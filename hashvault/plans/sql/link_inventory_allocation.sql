SELECT inventory_allocation_pk, part_pk, supplier_pk, lineitem_pk, load_date, record_source FROM (
    SELECT inventory_allocation_pk, part_pk, supplier_pk, lineitem_pk, load_date, 'TPCH-ORDERS' AS record_source, 0 AS src_rank FROM ({stg_orders}) WHERE orderkey IS NOT NULL AND linenumber IS NOT NULL AND partkey IS NOT NULL AND supplierkey IS NOT NULL
) QUALIFY row_number() OVER (PARTITION BY inventory_allocation_pk ORDER BY load_date, src_rank, part_pk, supplier_pk, lineitem_pk) = 1
