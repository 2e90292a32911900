WITH totals AS (
    SELECT (SELECT sum(total_price) FROM ({fct_orders})) AS fct_total,
           (SELECT sum(totalprice) FROM ({sat_order_order_details})) AS sat_total
)
SELECT CAST(fct_total AS DECIMAL(22,2)) AS fct_total, CAST(sat_total AS DECIMAL(22,2)) AS sat_total,
       CAST(abs(fct_total - sat_total) AS DECIMAL(23,2)) AS difference
FROM totals WHERE abs(fct_total - sat_total) > 0.0183
