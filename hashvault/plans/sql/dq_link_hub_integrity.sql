SELECT k.order_customer_pk, k.customer_pk, k.order_pk FROM ({link_customer_order}) k
WHERE k.customer_pk NOT IN (SELECT customer_pk FROM ({hub_customer})) OR k.order_pk NOT IN (SELECT order_pk FROM ({hub_order}))
