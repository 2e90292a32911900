SELECT l_orderkey, l_linenumber, l_shipdate, l_commitdate, load_date FROM src_lineitem WHERE NOT (l_commitdate >= l_shipdate)
