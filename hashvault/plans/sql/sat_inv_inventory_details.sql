WITH candidates AS (
    SELECT inventory_pk, inventory_hashdiff, availqty, supplycost, part_supply_comment, effective_from, load_date, 'TPCH-INVENTORY' AS record_source FROM ({stg_inventory}) WHERE inventory_pk IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY inventory_pk, load_date ORDER BY inventory_hashdiff NULLS LAST, effective_from NULLS LAST, availqty NULLS LAST, supplycost NULLS LAST, part_supply_comment NULLS LAST) = 1
)
SELECT inventory_pk, inventory_hashdiff, availqty, supplycost, part_supply_comment, effective_from, load_date, record_source FROM candidates
QUALIFY lag(inventory_hashdiff) OVER (PARTITION BY inventory_pk ORDER BY load_date) IS DISTINCT FROM inventory_hashdiff
