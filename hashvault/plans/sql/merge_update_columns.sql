WITH t AS (SELECT c_custkey, max(CASE WHEN rk = 1 THEN c_name END) AS c_name,
           max(CASE WHEN rk = 1 THEN c_acctbal END) AS c_acctbal,
           min(load_date) AS first_seen, max(load_date) AS last_seen
    FROM (SELECT *, row_number() OVER (PARTITION BY c_custkey ORDER BY load_date DESC, c_name NULLS LAST, c_address NULLS LAST, c_nationkey NULLS LAST, c_phone NULLS LAST, c_acctbal NULLS LAST, c_mktsegment NULLS LAST, c_comment NULLS LAST) AS rk
          FROM src_customer WHERE load_date <= DATE '1995-12-31')
    GROUP BY c_custkey),
     u AS (SELECT c_custkey, max(CASE WHEN rk = 1 THEN c_name END) AS c_name,
           max(CASE WHEN rk = 1 THEN c_acctbal END) AS c_acctbal,
           min(load_date) AS first_seen, max(load_date) AS last_seen
    FROM (SELECT *, row_number() OVER (PARTITION BY c_custkey ORDER BY load_date DESC, c_name NULLS LAST, c_address NULLS LAST, c_nationkey NULLS LAST, c_phone NULLS LAST, c_acctbal NULLS LAST, c_mktsegment NULLS LAST, c_comment NULLS LAST) AS rk
          FROM src_customer WHERE load_date > DATE '1995-12-31')
    GROUP BY c_custkey)
SELECT coalesce(t.c_custkey, u.c_custkey) AS c_custkey,
       CASE WHEN t.c_custkey IS NULL THEN u.c_name ELSE t.c_name END AS c_name,
       CASE WHEN u.c_custkey IS NULL THEN t.c_acctbal ELSE u.c_acctbal END AS c_acctbal,
       CASE WHEN t.c_custkey IS NULL THEN u.first_seen ELSE t.first_seen END AS first_seen,
       CASE WHEN u.c_custkey IS NULL THEN t.last_seen ELSE u.last_seen END AS last_seen
FROM t FULL OUTER JOIN u ON t.c_custkey = u.c_custkey
