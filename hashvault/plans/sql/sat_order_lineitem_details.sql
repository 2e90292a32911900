WITH candidates AS (
    SELECT lineitem_pk, lineitem_hashdiff, commitdate, discount, extendedprice, line_comment, quantity, receiptdate, returnflag, shipdate, shipinstruct, shipmode, tax, effective_from, load_date, 'TPCH-ORDERS' AS record_source FROM ({stg_orders}) WHERE orderkey IS NOT NULL AND linenumber IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lineitem_pk, load_date ORDER BY lineitem_hashdiff NULLS LAST, effective_from NULLS LAST, commitdate NULLS LAST, discount NULLS LAST, extendedprice NULLS LAST, line_comment NULLS LAST, quantity NULLS LAST, receiptdate NULLS LAST, returnflag NULLS LAST, shipdate NULLS LAST, shipinstruct NULLS LAST, shipmode NULLS LAST, tax NULLS LAST) = 1
)
SELECT lineitem_pk, lineitem_hashdiff, commitdate, discount, extendedprice, line_comment, quantity, receiptdate, returnflag, shipdate, shipinstruct, shipmode, tax, effective_from, load_date, record_source FROM candidates
QUALIFY lag(lineitem_hashdiff) OVER (PARTITION BY lineitem_pk ORDER BY load_date) IS DISTINCT FROM lineitem_hashdiff
