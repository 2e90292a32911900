SELECT transaction_pk, customer_pk, order_pk, transaction_number, transaction_date, type, amount, effective_from,
       load_date, record_source
FROM ({v_stg_transactions})
WHERE transaction_pk IS NOT NULL AND customer_pk IS NOT NULL AND order_pk IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_pk ORDER BY load_date, amount NULLS LAST, customer_pk NULLS LAST, order_pk NULLS LAST, transaction_number NULLS LAST, transaction_date NULLS LAST, type NULLS LAST, effective_from NULLS LAST, record_source NULLS LAST) = 1
