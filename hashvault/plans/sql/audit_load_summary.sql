SELECT 'Customers modified' AS metric, count(*) AS row_count FROM src_customer WHERE load_date = DATE '1995-06-17'
UNION ALL SELECT 'Orders loaded', count(*) FROM src_orders WHERE load_date = DATE '1995-06-17'
UNION ALL SELECT 'Line items loaded', count(*) FROM src_lineitem WHERE load_date = DATE '1995-06-17'
