WITH lines AS (
    SELECT *, coalesce(l_receiptdate > l_commitdate, false) AS late FROM ({one_line_a_load})
    QUALIFY row_number() OVER (PARTITION BY l_orderkey, l_linenumber ORDER BY load_date DESC) = 1
),
held AS (
    SELECT l_orderkey, min(l_suppkey) FILTER (late) AS supplierkey FROM lines GROUP BY l_orderkey
    HAVING count(DISTINCT l_suppkey) > 1 AND count(DISTINCT l_suppkey) FILTER (late) = 1
),
names AS (
    SELECT s_suppkey, s_name FROM ({one_supplier_a_load})
    QUALIFY row_number() OVER (PARTITION BY s_suppkey ORDER BY load_date DESC) = 1
),
every AS (SELECT s_suppkey AS supplierkey FROM names UNION SELECT l_suppkey FROM lines)
SELECT e.supplierkey, any_value(s_name) AS supplier_name, count(l_orderkey) AS line_count,
       count(*) FILTER (late) AS late_lines,
       CAST(coalesce(sum(l_receiptdate - l_commitdate) FILTER (late), 0) AS BIGINT) AS late_days,
       count(DISTINCT l_orderkey) AS order_count,
       (SELECT count(*) FROM held h WHERE h.supplierkey = e.supplierkey) AS orders_held_up
FROM every e LEFT JOIN names ON s_suppkey = e.supplierkey LEFT JOIN lines ON l_suppkey = e.supplierkey
GROUP BY e.supplierkey
