SELECT l.l_orderkey AS orderkey, l.l_partkey AS partkey, l.l_suppkey AS supplierkey, l.l_linenumber AS linenumber,
       l.l_quantity AS quantity, l.l_extendedprice AS extendedprice, l.l_discount AS discount, l.l_tax AS tax,
       l.l_returnflag AS returnflag, l.l_linestatus AS linestatus, l.l_shipdate AS shipdate,
       l.l_commitdate AS commitdate, l.l_receiptdate AS receiptdate, l.l_shipinstruct AS shipinstruct,
       l.l_shipmode AS shipmode, l.l_comment AS line_comment, o.o_custkey AS customerkey,
       o.o_orderstatus AS orderstatus, o.o_totalprice AS totalprice, o.o_orderdate AS orderdate,
       o.o_orderpriority AS orderpriority, o.o_clerk AS clerk, o.o_shippriority AS shippriority,
       o.o_comment AS order_comment, o.load_date AS load_date, c.c_name AS customer_name,
       c.c_address AS customer_address, c.c_nationkey AS customer_nation_key, c.c_phone AS customer_phone,
       c.c_acctbal AS customer_accbal, c.c_mktsegment AS customer_mktsegment, c.c_comment AS customer_comment,
       n.n_name AS customer_nation_name, n.n_regionkey AS customer_region_key, n.n_comment AS customer_nation_comment,
       r.r_name AS customer_region_name, r.r_comment AS customer_region_comment
FROM src_orders o
LEFT JOIN src_lineitem l ON l.l_orderkey = o.o_orderkey AND l.load_date = o.load_date
LEFT JOIN (
    SELECT * FROM src_customer
    QUALIFY row_number() OVER (PARTITION BY c_custkey, load_date
        ORDER BY c_name NULLS LAST, c_address NULLS LAST, c_nationkey NULLS LAST, c_phone NULLS LAST, c_acctbal NULLS LAST, c_mktsegment NULLS LAST, c_comment NULLS LAST) = 1
) c ON c.c_custkey = o.o_custkey AND c.load_date = o.load_date
LEFT JOIN src_nation n ON n.n_nationkey = c.c_nationkey
LEFT JOIN src_region r ON r.r_regionkey = n.n_regionkey
