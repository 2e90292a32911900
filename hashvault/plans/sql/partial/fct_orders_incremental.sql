WITH stored AS (
    WITH {cut_landing}
    SELECT * FROM ({fct_orders})
),
mark AS (SELECT max(load_date) AS m FROM stored),
fresh AS (SELECT * FROM ({fct_orders}) WHERE load_date > (SELECT m FROM mark))
SELECT * FROM stored WHERE order_sk NOT IN (SELECT order_sk FROM fresh)
UNION ALL
SELECT * FROM fresh
