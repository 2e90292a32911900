WITH latest AS (
    SELECT * FROM ({sat_order_order_details})
    QUALIFY row_number() OVER (PARTITION BY order_pk ORDER BY load_date DESC) = 1
),
current_dim AS (SELECT customer_sk, customer_pk FROM ({dim_customer}) WHERE is_current)
SELECT md5(o.order_pk) AS order_sk, o.order_pk, coalesce(d.customer_sk, 'UNKNOWN') AS customer_sk, k.customer_pk,
       o.orderdate AS order_date, o.orderstatus AS order_status, o.orderpriority AS order_priority,
       o.totalprice AS total_price, o.clerk, o.shippriority AS ship_priority, o.order_comment, o.load_date
FROM latest o
JOIN ({link_customer_order}) k ON k.order_pk = o.order_pk
LEFT JOIN current_dim d ON d.customer_pk = k.customer_pk
