SELECT c_custkey, load_date, md5(nullif(upper(trim(CAST(c_custkey AS VARCHAR))), '')) AS customer_pk,
 md5(coalesce(md5(nullif(upper(trim(CAST(c_custkey AS VARCHAR))), '')), '^^') || '-' || coalesce(CAST(load_date AS VARCHAR), '^^')) AS customer_sk
FROM src_customer
