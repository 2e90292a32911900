SELECT customer_pk, count(*) AS current_count FROM ({dim_customer}) WHERE is_current
GROUP BY customer_pk HAVING count(*) > 1
