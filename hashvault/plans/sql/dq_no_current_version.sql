SELECT customer_pk, count(*) FILTER (WHERE is_current) AS current_count
FROM ({dim_customer})
GROUP BY customer_pk
HAVING count(*) FILTER (WHERE is_current) = 0
