SELECT nation_region_pk, nation_pk, region_pk, load_date, record_source FROM (
    SELECT nation_region_pk, nation_pk, region_pk, load_date, 'TPCH-ORDERS' AS record_source, 0 AS src_rank FROM ({stg_orders}) WHERE customer_nation_key IS NOT NULL AND customer_region_key IS NOT NULL
    UNION ALL
    SELECT nation_region_pk, nation_pk, region_pk, load_date, 'TPCH-INVENTORY' AS record_source, 1 AS src_rank FROM ({stg_inventory}) WHERE supplier_nation_key IS NOT NULL AND supplier_region_key IS NOT NULL
) QUALIFY row_number() OVER (PARTITION BY nation_region_pk ORDER BY load_date, src_rank, nation_pk, region_pk) = 1
