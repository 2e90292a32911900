WITH candidates AS (
    SELECT order_pk, order_hashdiff, orderstatus, totalprice, orderdate, orderpriority, clerk, shippriority, order_comment, effective_from, load_date, 'TPCH-ORDERS' AS record_source FROM ({stg_orders}) WHERE orderkey IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_pk, load_date ORDER BY order_hashdiff NULLS LAST, effective_from NULLS LAST, orderstatus NULLS LAST, totalprice NULLS LAST, orderdate NULLS LAST, orderpriority NULLS LAST, clerk NULLS LAST, shippriority NULLS LAST, order_comment NULLS LAST) = 1
)
SELECT order_pk, order_hashdiff, orderstatus, totalprice, orderdate, orderpriority, clerk, shippriority, order_comment, effective_from, load_date, record_source FROM candidates
QUALIFY lag(order_hashdiff) OVER (PARTITION BY order_pk ORDER BY load_date) IS DISTINCT FROM order_hashdiff
