SELECT r.*,
    md5(nullif(upper(trim(CAST(customerkey AS VARCHAR))), '')) AS customer_pk,
    CASE WHEN nullif(upper(trim(CAST(customerkey AS VARCHAR))), '') IS NULL AND nullif(upper(trim(CAST(customer_nation_key AS VARCHAR))), '') IS NULL THEN NULL ELSE md5(coalesce(nullif(upper(trim(CAST(customerkey AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(customer_nation_key AS VARCHAR))), ''), '^^')) END AS link_customer_nation_pk,
    md5(nullif(upper(trim(CAST(customer_nation_key AS VARCHAR))), '')) AS nation_pk,
    md5(nullif(upper(trim(CAST(customer_region_key AS VARCHAR))), '')) AS region_pk,
    CASE WHEN nullif(upper(trim(CAST(customer_nation_key AS VARCHAR))), '') IS NULL AND nullif(upper(trim(CAST(customer_region_key AS VARCHAR))), '') IS NULL THEN NULL ELSE md5(coalesce(nullif(upper(trim(CAST(customer_nation_key AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(customer_region_key AS VARCHAR))), ''), '^^')) END AS nation_region_pk,
    md5(nullif(upper(trim(CAST(orderkey AS VARCHAR))), '')) AS order_pk,
    CASE WHEN nullif(upper(trim(CAST(customerkey AS VARCHAR))), '') IS NULL AND nullif(upper(trim(CAST(orderkey AS VARCHAR))), '') IS NULL THEN NULL ELSE md5(coalesce(nullif(upper(trim(CAST(customerkey AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(orderkey AS VARCHAR))), ''), '^^')) END AS order_customer_pk,
    CASE WHEN nullif(upper(trim(CAST(orderkey AS VARCHAR))), '') IS NULL AND nullif(upper(trim(CAST(linenumber AS VARCHAR))), '') IS NULL THEN NULL ELSE md5(coalesce(nullif(upper(trim(CAST(orderkey AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(linenumber AS VARCHAR))), ''), '^^')) END AS lineitem_pk,
    CASE WHEN nullif(upper(trim(CAST(orderkey AS VARCHAR))), '') IS NULL AND nullif(upper(trim(CAST(orderkey AS VARCHAR))), '') IS NULL AND nullif(upper(trim(CAST(linenumber AS VARCHAR))), '') IS NULL THEN NULL ELSE md5(coalesce(nullif(upper(trim(CAST(orderkey AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(orderkey AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(linenumber AS VARCHAR))), ''), '^^')) END AS link_lineitem_order_pk,
    md5(nullif(upper(trim(CAST(partkey AS VARCHAR))), '')) AS part_pk,
    md5(nullif(upper(trim(CAST(supplierkey AS VARCHAR))), '')) AS supplier_pk,
    CASE WHEN nullif(upper(trim(CAST(linenumber AS VARCHAR))), '') IS NULL AND nullif(upper(trim(CAST(partkey AS VARCHAR))), '') IS NULL AND nullif(upper(trim(CAST(supplierkey AS VARCHAR))), '') IS NULL THEN NULL ELSE md5(coalesce(nullif(upper(trim(CAST(linenumber AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(partkey AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(supplierkey AS VARCHAR))), ''), '^^')) END AS inventory_allocation_pk,
    md5(coalesce(nullif(upper(trim(CAST(customer_accbal AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(customer_address AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(customer_comment AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(customerkey AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(customer_mktsegment AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(customer_name AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(customer_phone AS VARCHAR))), ''), '^^')) AS customer_hashdiff,
    md5(coalesce(nullif(upper(trim(CAST(customer_nation_comment AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(customer_nation_key AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(customer_nation_name AS VARCHAR))), ''), '^^')) AS customer_nation_hashdiff,
    md5(coalesce(nullif(upper(trim(CAST(customer_region_comment AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(customer_region_key AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(customer_region_name AS VARCHAR))), ''), '^^')) AS customer_region_hashdiff,
    md5(coalesce(nullif(upper(trim(CAST(commitdate AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(discount AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(extendedprice AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(line_comment AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(linenumber AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(linestatus AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(orderkey AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(quantity AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(receiptdate AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(returnflag AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(shipdate AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(shipinstruct AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(shipmode AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(tax AS VARCHAR))), ''), '^^')) AS lineitem_hashdiff,
    md5(coalesce(nullif(upper(trim(CAST(clerk AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(order_comment AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(orderdate AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(orderkey AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(orderpriority AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(orderstatus AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(shippriority AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(totalprice AS VARCHAR))), ''), '^^')) AS order_hashdiff,
    orderdate AS effective_from
FROM ({raw_orders}) r
