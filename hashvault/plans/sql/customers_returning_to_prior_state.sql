WITH sat AS ({sat_order_customer_details}),
marked AS (
    SELECT customer_pk,
           row_number() OVER (PARTITION BY customer_pk, customer_hashdiff ORDER BY load_date) > 1 AS is_return
    FROM sat
)
SELECT customer_pk, count(*) AS versions_count, count(*) FILTER (WHERE is_return) AS returns_count
FROM marked GROUP BY customer_pk HAVING count(*) FILTER (WHERE is_return) > 0
