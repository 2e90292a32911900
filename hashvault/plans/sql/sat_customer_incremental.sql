WITH stored AS (
    WITH {cut_landing}
    SELECT * FROM ({sat_order_customer_details})
)
SELECT * FROM ({sat_order_customer_details})
EXCEPT ALL
SELECT * FROM stored
