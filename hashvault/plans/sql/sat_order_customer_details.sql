WITH candidates AS (
    SELECT customer_pk, customer_hashdiff, customer_name, customer_address, customer_phone, customer_accbal, customer_mktsegment, customer_comment, effective_from, load_date, 'TPCH-ORDERS' AS record_source FROM ({stg_orders}) WHERE customerkey IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_pk, load_date ORDER BY customer_hashdiff NULLS LAST, effective_from NULLS LAST, customer_name NULLS LAST, customer_address NULLS LAST, customer_phone NULLS LAST, customer_accbal NULLS LAST, customer_mktsegment NULLS LAST, customer_comment NULLS LAST) = 1
)
SELECT customer_pk, customer_hashdiff, customer_name, customer_address, customer_phone, customer_accbal, customer_mktsegment, customer_comment, effective_from, load_date, record_source FROM candidates
QUALIFY lag(customer_hashdiff) OVER (PARTITION BY customer_pk ORDER BY load_date) IS DISTINCT FROM customer_hashdiff
