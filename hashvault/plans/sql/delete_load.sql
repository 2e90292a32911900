SELECT * FROM src_orders WHERE load_date IS DISTINCT FROM DATE '1995-06-17'
