SELECT o_orderkey, load_date FROM src_orders WHERE o_custkey IS NULL
