WITH stored AS (
    WITH {cut_landing}
    SELECT customer_pk FROM ({hub_customer})
)
SELECT * FROM ({hub_customer}) WHERE customer_pk NOT IN (SELECT customer_pk FROM stored)
