WITH candidates AS (
    SELECT part_pk, part_hashdiff, part_name, part_mfgr, part_brand, part_type, part_size, part_container, part_retailprice, part_comment, effective_from, load_date, 'TPCH-INVENTORY' AS record_source FROM ({stg_inventory}) WHERE partkey IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY part_pk, load_date ORDER BY part_hashdiff NULLS LAST, effective_from NULLS LAST, part_name NULLS LAST, part_mfgr NULLS LAST, part_brand NULLS LAST, part_type NULLS LAST, part_size NULLS LAST, part_container NULLS LAST, part_retailprice NULLS LAST, part_comment NULLS LAST) = 1
)
SELECT part_pk, part_hashdiff, part_name, part_mfgr, part_brand, part_type, part_size, part_container, part_retailprice, part_comment, effective_from, load_date, record_source FROM candidates
QUALIFY lag(part_hashdiff) OVER (PARTITION BY part_pk ORDER BY load_date) IS DISTINCT FROM part_hashdiff
