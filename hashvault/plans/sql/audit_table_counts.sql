SELECT 'src_region' AS table_name, count(*) AS row_count FROM src_region
UNION ALL
SELECT 'src_nation' AS table_name, count(*) AS row_count FROM src_nation
UNION ALL
SELECT 'src_customer' AS table_name, count(*) AS row_count FROM src_customer
UNION ALL
SELECT 'src_supplier' AS table_name, count(*) AS row_count FROM src_supplier
UNION ALL
SELECT 'src_part' AS table_name, count(*) AS row_count FROM src_part
UNION ALL
SELECT 'src_partsupp' AS table_name, count(*) AS row_count FROM src_partsupp
UNION ALL
SELECT 'src_orders' AS table_name, count(*) AS row_count FROM src_orders
UNION ALL
SELECT 'src_lineitem' AS table_name, count(*) AS row_count FROM src_lineitem
