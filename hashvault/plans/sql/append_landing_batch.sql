SELECT * FROM src_lineitem
