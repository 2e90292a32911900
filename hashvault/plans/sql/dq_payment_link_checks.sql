WITH link AS ({t_link_transactions})
SELECT 'transaction_pk' AS column_name, 'unique' AS check_name,
       count(transaction_pk) - count(DISTINCT transaction_pk) AS failures FROM link
UNION ALL
SELECT name, 'not_null', total - filled FROM (
    UNPIVOT (SELECT count(*) AS total, count(transaction_pk) AS transaction_pk, count(customer_pk) AS customer_pk,
                    count(order_pk) AS order_pk, count(load_date) AS load_date,
                    count(effective_from) AS effective_from, count(record_source) AS record_source FROM link)
    ON COLUMNS(* EXCLUDE total) INTO NAME name VALUE filled)
UNION ALL
SELECT 'customer_pk', 'relationships', count(*) FROM link
WHERE customer_pk NOT IN (SELECT customer_pk FROM ({hub_customer}))
UNION ALL
SELECT 'order_pk', 'relationships', count(*) FROM link WHERE order_pk NOT IN (SELECT order_pk FROM ({hub_order}))
