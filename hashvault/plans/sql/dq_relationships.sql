SELECT o.o_orderkey, o.o_custkey, o.load_date FROM src_orders o
WHERE o.o_custkey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM src_customer c WHERE c.c_custkey = o.o_custkey)
