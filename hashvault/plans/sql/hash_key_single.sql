SELECT o_orderkey, load_date, md5(nullif(upper(trim(CAST(o_orderkey AS VARCHAR))), '')) AS order_pk FROM src_orders
