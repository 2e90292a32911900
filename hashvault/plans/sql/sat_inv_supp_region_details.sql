WITH candidates AS (
    SELECT supplier_pk, supplier_region_hashdiff, supplier_region_name, supplier_region_comment, effective_from, load_date, 'TPCH-INVENTORY' AS record_source FROM ({stg_inventory}) WHERE supplierkey IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY supplier_pk, load_date ORDER BY supplier_region_hashdiff NULLS LAST, effective_from NULLS LAST, supplier_region_name NULLS LAST, supplier_region_comment NULLS LAST) = 1
)
SELECT supplier_pk, supplier_region_hashdiff, supplier_region_name, supplier_region_comment, effective_from, load_date, record_source FROM candidates
QUALIFY lag(supplier_region_hashdiff) OVER (PARTITION BY supplier_pk ORDER BY load_date) IS DISTINCT FROM supplier_region_hashdiff
