SELECT c_custkey, load_date,
 md5(coalesce(nullif(upper(trim(CAST(c_acctbal AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(c_address AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(c_comment AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(c_custkey AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(c_mktsegment AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(c_name AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(c_phone AS VARCHAR))), ''), '^^')) AS customer_hashdiff
FROM src_customer
