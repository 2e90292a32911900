SELECT t.transaction_pk, t.customer_pk, t.order_pk FROM ({t_link_transactions}) t
WHERE t.customer_pk NOT IN (SELECT customer_pk FROM ({hub_customer})) OR t.order_pk NOT IN (SELECT order_pk FROM ({hub_order}))
