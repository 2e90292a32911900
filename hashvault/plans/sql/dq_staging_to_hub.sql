SELECT DISTINCT md5(nullif(upper(trim(CAST(customerkey AS VARCHAR))), '')) AS customer_pk FROM ({raw_orders}) r
WHERE customerkey IS NOT NULL AND md5(nullif(upper(trim(CAST(customerkey AS VARCHAR))), '')) NOT IN (SELECT customer_pk FROM ({hub_customer}))
