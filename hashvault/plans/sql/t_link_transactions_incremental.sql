WITH stored AS (
    WITH {cut_landing}
    SELECT transaction_pk FROM ({t_link_transactions})
)
SELECT * FROM ({t_link_transactions}) WHERE transaction_pk NOT IN (SELECT transaction_pk FROM stored)
