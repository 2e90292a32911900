WITH newest AS (
    SELECT *, md5(CAST(c_custkey AS VARCHAR)) AS pk FROM ({latest_customer_version})
),
current_rows AS (
    SELECT d.*, h.customerkey FROM ({dim_customer}) d LEFT JOIN ({hub_customer}) h ON h.customer_pk = d.customer_pk
    WHERE is_current
),
compared AS (
    SELECT coalesce(pk, customer_pk) AS customer_pk, coalesce(c_custkey, customerkey) AS customerkey,
       CASE WHEN customer_pk IS NULL THEN 'no dimension row' WHEN pk IS NULL THEN 'never landed'
            ELSE 'outdated' END AS finding,
       concat_ws(',', CASE WHEN (nullif(upper(trim(customer_name)), '') IS DISTINCT FROM nullif(upper(trim(c_name)), '')) THEN 'customer_name' END,
           CASE WHEN (nullif(upper(trim(customer_address)), '') IS DISTINCT FROM nullif(upper(trim(c_address)), '')) THEN 'customer_address' END,
           CASE WHEN (nullif(upper(trim(customer_phone)), '') IS DISTINCT FROM nullif(upper(trim(c_phone)), '')) THEN 'customer_phone' END,
           CASE WHEN (customer_accbal IS DISTINCT FROM c_acctbal) THEN 'customer_accbal' END,
           CASE WHEN (nullif(upper(trim(customer_mktsegment)), '') IS DISTINCT FROM nullif(upper(trim(c_mktsegment)), '')) THEN 'customer_mktsegment' END,
           CASE WHEN (nullif(upper(trim(customer_comment)), '') IS DISTINCT FROM nullif(upper(trim(c_comment)), '')) THEN 'customer_comment' END) AS names,
       load_date AS landed_on, valid_from
    FROM newest FULL JOIN current_rows ON customer_pk = pk
)
SELECT customer_pk, customerkey, finding, CASE WHEN finding = 'outdated' THEN names END AS changed, landed_on, valid_from
FROM compared WHERE finding <> 'outdated' OR names <> ''
