WITH counts AS (
    SELECT (SELECT count(DISTINCT md5(nullif(upper(trim(CAST(orderkey AS VARCHAR))), ''))) FROM ({raw_orders})) AS order_count,
           (SELECT count(*) FROM ({hub_order})) AS hub_count,
           (SELECT count(*) FROM ({fct_orders})) AS fct_count
)
SELECT 'staging' AS layer, order_count, hub_count, fct_count FROM counts
WHERE order_count <> hub_count OR hub_count <> fct_count
