WITH candidates AS (
    SELECT supplier_pk, supplier_nation_hashdiff, supplier_nation_name, supplier_nation_comment, effective_from, load_date, 'TPCH-INVENTORY' AS record_source FROM ({stg_inventory}) WHERE supplierkey IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY supplier_pk, load_date ORDER BY supplier_nation_hashdiff NULLS LAST, effective_from NULLS LAST, supplier_nation_name NULLS LAST, supplier_nation_comment NULLS LAST) = 1
)
SELECT supplier_pk, supplier_nation_hashdiff, supplier_nation_name, supplier_nation_comment, effective_from, load_date, record_source FROM candidates
QUALIFY lag(supplier_nation_hashdiff) OVER (PARTITION BY supplier_pk ORDER BY load_date) IS DISTINCT FROM supplier_nation_hashdiff
