WITH grid AS (
    SELECT h.customer_pk, CAST(d.day AS DATE) AS as_of_date
    FROM ({hub_customer}) h
    JOIN generate_series(DATE '1992-01-01', DATE '1998-12-30', INTERVAL 1 DAY) d(day) ON TRUE
)
SELECT g.customer_pk, g.as_of_date,
       coalesce(s.customer_pk, '00000000000000000000000000000000') AS sat_order_customer_details_pk,
       coalesce(CAST(s.load_date AS TIMESTAMP), TIMESTAMP '1900-01-01 00:00:00') AS sat_order_customer_details_ldts
FROM grid g
ASOF LEFT JOIN ({sat_order_customer_details}) s ON g.customer_pk = s.customer_pk AND g.as_of_date >= s.load_date
