SELECT upper(trim(d.customer_mktsegment)) AS market_segment, count(*) AS order_count,
       CAST(sum(f.total_price) AS DECIMAL(22,2)) AS revenue
FROM ({fct_orders}) f
LEFT JOIN ({dim_customer}) d ON d.customer_sk = f.customer_sk
GROUP BY 1
