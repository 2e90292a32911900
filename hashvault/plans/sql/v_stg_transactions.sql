SELECT order_id, customer_id, order_date, transaction_date, transaction_number, amount, type,
       CAST(transaction_date + INTERVAL 1 DAY AS DATE) AS load_date, 'RAW_TRANSACTIONS' AS record_source,
       transaction_date AS effective_from,
       CASE WHEN nullif(upper(trim(CAST(customer_id AS VARCHAR))), '') IS NULL AND nullif(upper(trim(CAST(transaction_number AS VARCHAR))), '') IS NULL THEN NULL ELSE md5(coalesce(nullif(upper(trim(CAST(customer_id AS VARCHAR))), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(transaction_number AS VARCHAR))), ''), '^^')) END AS transaction_pk,
       md5(nullif(upper(trim(CAST(customer_id AS VARCHAR))), '')) AS customer_pk,
       md5(nullif(upper(trim(CAST(order_id AS VARCHAR))), '')) AS order_pk
FROM ({raw_transactions}) t
