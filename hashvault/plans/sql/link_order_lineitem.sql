SELECT link_lineitem_order_pk, order_pk, lineitem_pk, load_date, record_source FROM (
    SELECT link_lineitem_order_pk, order_pk, lineitem_pk, load_date, 'TPCH-ORDERS' AS record_source, 0 AS src_rank FROM ({stg_orders}) WHERE orderkey IS NOT NULL AND linenumber IS NOT NULL
) QUALIFY row_number() OVER (PARTITION BY link_lineitem_order_pk ORDER BY load_date, src_rank, order_pk, lineitem_pk) = 1
