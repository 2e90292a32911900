SELECT * FROM src_customer WHERE c_name LIKE 'Customer#00000004%'
