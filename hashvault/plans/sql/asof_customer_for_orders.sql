WITH c AS (
    SELECT * FROM src_customer
    QUALIFY row_number() OVER (PARTITION BY c_custkey, load_date
        ORDER BY c_name NULLS LAST, c_address NULLS LAST, c_nationkey NULLS LAST, c_phone NULLS LAST, c_acctbal NULLS LAST, c_mktsegment NULLS LAST, c_comment NULLS LAST) = 1
)
SELECT o.o_orderkey, o.o_custkey, o.load_date, c.load_date AS customer_load_date, c.c_name, c.c_address,
       c.c_nationkey, c.c_phone, c.c_acctbal, c.c_mktsegment, c.c_comment
FROM src_orders o
ASOF LEFT JOIN c ON c.c_custkey = o.o_custkey AND o.load_date >= c.load_date
