SELECT h.customer_pk, h.customerkey FROM ({hub_customer}) h
WHERE NOT EXISTS (SELECT 1 FROM ({sat_order_customer_details}) s WHERE s.customer_pk = h.customer_pk)
