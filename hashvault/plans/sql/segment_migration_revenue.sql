WITH dim AS (SELECT *, upper(trim(customer_mktsegment)) AS segment FROM ({dim_customer}))
SELECT t.segment AS segment_at_order, n.segment AS segment_now, count(*) AS order_count, sum(total_price) AS revenue
FROM ({fct_orders}) f
JOIN ({hub_order}) h ON h.order_pk = f.order_pk
LEFT JOIN dim n ON n.customer_sk = f.customer_sk
LEFT JOIN dim t ON t.customer_pk = f.customer_pk AND t.valid_from <= h.load_date AND h.load_date < t.valid_to
GROUP BY ALL
