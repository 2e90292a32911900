WITH snap AS ({customer_attributes_asof}),
changes AS (
    SELECT * FROM snap
    QUALIFY lag(customer_hashdiff) OVER (PARTITION BY customer_pk ORDER BY as_of_date) IS DISTINCT FROM customer_hashdiff
)
SELECT md5(customer_pk || '-' || CAST(as_of_date AS VARCHAR)) AS customer_sk, customer_pk, customer_name,
       customer_address, customer_phone, customer_accbal, customer_mktsegment, customer_comment,
       as_of_date AS valid_from,
       coalesce(CAST(lead(as_of_date) OVER w AS TIMESTAMP), TIMESTAMP '9999-12-31 23:59:59') AS valid_to,
       lead(as_of_date) OVER w IS NULL AS is_current
FROM changes
WINDOW w AS (PARTITION BY customer_pk ORDER BY as_of_date)
