WITH candidates AS (
    SELECT customer_pk, customer_region_hashdiff, customer_region_name, customer_region_comment, effective_from, load_date, 'TPCH-ORDERS' AS record_source FROM ({stg_orders}) WHERE customerkey IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_pk, load_date ORDER BY customer_region_hashdiff NULLS LAST, effective_from NULLS LAST, customer_region_name NULLS LAST, customer_region_comment NULLS LAST) = 1
)
SELECT customer_pk, customer_region_hashdiff, customer_region_name, customer_region_comment, effective_from, load_date, record_source FROM candidates
QUALIFY lag(customer_region_hashdiff) OVER (PARTITION BY customer_pk ORDER BY load_date) IS DISTINCT FROM customer_region_hashdiff
