WITH candidates AS (
    SELECT customer_pk, customer_nation_hashdiff, customer_nation_name, customer_nation_comment, effective_from, load_date, 'TPCH-ORDERS' AS record_source FROM ({stg_orders}) WHERE customerkey IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_pk, load_date ORDER BY customer_nation_hashdiff NULLS LAST, effective_from NULLS LAST, customer_nation_name NULLS LAST, customer_nation_comment NULLS LAST) = 1
)
SELECT customer_pk, customer_nation_hashdiff, customer_nation_name, customer_nation_comment, effective_from, load_date, record_source FROM candidates
QUALIFY lag(customer_nation_hashdiff) OVER (PARTITION BY customer_pk ORDER BY load_date) IS DISTINCT FROM customer_nation_hashdiff
