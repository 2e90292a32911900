SELECT part_pk, partkey, load_date, record_source FROM (
    SELECT part_pk AS part_pk, partkey AS partkey, load_date, 'TPCH-ORDERS' AS record_source, 0 AS src_rank FROM ({stg_orders}) WHERE partkey IS NOT NULL
    UNION ALL
    SELECT part_pk AS part_pk, partkey AS partkey, load_date, 'TPCH-INVENTORY' AS record_source, 1 AS src_rank FROM ({stg_inventory}) WHERE partkey IS NOT NULL
) QUALIFY row_number() OVER (PARTITION BY part_pk ORDER BY load_date, src_rank, partkey) = 1
