SELECT o_orderkey, count(*) AS n_rows FROM src_orders WHERE o_orderkey IS NOT NULL GROUP BY o_orderkey HAVING count(*) > 1
