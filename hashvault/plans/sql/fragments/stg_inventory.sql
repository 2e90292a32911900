SELECT i.*,
    md5(nullif(upper(trim(CAST(supplierkey AS VARCHAR))), '')) AS supplier_pk,
    md5(nullif(upper(trim(CAST(supplier_nation_key AS VARCHAR))), '')) AS nation_pk,
    md5(nullif(upper(trim(CAST(supplier_region_key AS VARCHAR))), '')) AS region_pk,
    CASE WHEN nullif(upper(trim(CAST(supplier_nation_key AS VARCHAR))), '') IS NULL AND nullif(upper(trim(CAST(supplier_region_key AS VARCHAR))), '') IS NULL THEN NULL ELSE md5(coalesce(nullif(upper(trim(CAST(supplier_nation_key AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(supplier_region_key AS VARCHAR))), ''), '^^')) END AS nation_region_pk,
    CASE WHEN nullif(upper(trim(CAST(supplierkey AS VARCHAR))), '') IS NULL AND nullif(upper(trim(CAST(supplier_nation_key AS VARCHAR))), '') IS NULL THEN NULL ELSE md5(coalesce(nullif(upper(trim(CAST(supplierkey AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(supplier_nation_key AS VARCHAR))), ''), '^^')) END AS link_supplier_nation_pk,
    md5(nullif(upper(trim(CAST(partkey AS VARCHAR))), '')) AS part_pk,
    CASE WHEN nullif(upper(trim(CAST(partkey AS VARCHAR))), '') IS NULL AND nullif(upper(trim(CAST(supplierkey AS VARCHAR))), '') IS NULL THEN NULL ELSE md5(coalesce(nullif(upper(trim(CAST(partkey AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(supplierkey AS VARCHAR))), ''), '^^')) END AS inventory_pk,
    md5(coalesce(nullif(upper(trim(CAST(supplier_acctbal AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(supplier_address AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(supplier_comment AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(supplier_name AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(supplier_phone AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(supplierkey AS VARCHAR))), ''), '^^')) AS supplier_hashdiff,
    md5(coalesce(nullif(upper(trim(CAST(part_brand AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(part_comment AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(part_container AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(part_mfgr AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(part_name AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(part_retailprice AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(part_size AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(part_type AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(partkey AS VARCHAR))), ''), '^^')) AS part_hashdiff,
    md5(coalesce(nullif(upper(trim(CAST(supplier_region_comment AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(supplier_region_key AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(supplier_region_name AS VARCHAR))), ''), '^^')) AS supplier_region_hashdiff,
    md5(coalesce(nullif(upper(trim(CAST(supplier_nation_comment AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(supplier_nation_key AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(supplier_nation_name AS VARCHAR))), ''), '^^')) AS supplier_nation_hashdiff,
    md5(coalesce(nullif(upper(trim(CAST(availqty AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(part_supply_comment AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(partkey AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(supplierkey AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(supplycost AS VARCHAR))), ''), '^^')) AS inventory_hashdiff,
    load_date AS effective_from
FROM ({raw_inventory}) i
