SELECT o_orderkey AS order_id, o_custkey AS customer_id, o_orderdate AS order_date,
       CAST(o_orderdate + INTERVAL 20 DAY AS DATE) AS transaction_date,
       CAST(rpad(CAST(o_orderkey AS VARCHAR) || CAST(o_custkey AS VARCHAR) || strftime(o_orderdate, '%Y%m%d'), 24, '0')
            AS DECIMAL(38,0)) AS transaction_number,
       o_totalprice AS amount,
       CASE WHEN CAST(('0x' || substr(md5(CAST(o_orderkey AS VARCHAR)), 1, 8)) AS BIGINT) % 2 = 0 THEN 'DR' ELSE 'CR' END AS type,
       load_date
FROM src_orders
