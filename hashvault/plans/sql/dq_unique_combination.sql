SELECT l_orderkey, l_linenumber, load_date, count(*) AS n_rows FROM src_lineitem GROUP BY ALL HAVING count(*) > 1
