src_region AS (SELECT * FROM src_region WHERE load_date <= DATE '1995-12-31'),
src_nation AS (SELECT * FROM src_nation WHERE load_date <= DATE '1995-12-31'),
src_customer AS (SELECT * FROM src_customer WHERE load_date <= DATE '1995-12-31'),
src_supplier AS (SELECT * FROM src_supplier WHERE load_date <= DATE '1995-12-31'),
src_part AS (SELECT * FROM src_part WHERE load_date <= DATE '1995-12-31'),
src_partsupp AS (SELECT * FROM src_partsupp WHERE load_date <= DATE '1995-12-31'),
src_orders AS (SELECT * FROM src_orders WHERE load_date <= DATE '1995-12-31'),
src_lineitem AS (SELECT * FROM src_lineitem WHERE load_date <= DATE '1995-12-31')
