WITH stored AS (
    WITH {cut_landing}
    SELECT order_customer_pk FROM ({link_customer_order})
)
SELECT * FROM ({link_customer_order}) WHERE order_customer_pk NOT IN (SELECT order_customer_pk FROM stored)
