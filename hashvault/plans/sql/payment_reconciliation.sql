WITH paid AS (SELECT order_pk, sum(amount) AS paid FROM ({t_link_transactions}) GROUP BY order_pk),
billed AS (
    SELECT order_pk, totalprice AS billed, 1 AS known FROM ({sat_order_order_details})
    QUALIFY row_number() OVER (PARTITION BY order_pk ORDER BY load_date DESC) = 1
)
SELECT coalesce(p.order_pk, b.order_pk) AS order_pk,
       CASE WHEN b.order_pk IS NULL THEN 'no order' WHEN p.order_pk IS NULL THEN 'no payment'
            ELSE 'amount differs' END AS finding,
       paid, billed, coalesce(paid, 0) - coalesce(billed, 0) AS difference
FROM paid p FULL JOIN billed b ON b.order_pk = p.order_pk
WHERE b.order_pk IS NULL OR p.order_pk IS NULL OR paid IS DISTINCT FROM billed
