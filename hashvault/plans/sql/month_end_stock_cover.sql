WITH months AS (
    SELECT last_day(CAST(m AS DATE)) AS month_end
    FROM generate_series(TIMESTAMP '1992-01-01', TIMESTAMP '1998-12-01', INTERVAL 1 MONTH) t(m)
),
lines AS (
    SELECT m.month_end, l.* FROM months m JOIN ({one_line_a_load}) l ON l.load_date <= m.month_end
    QUALIFY row_number() OVER (PARTITION BY month_end, l_orderkey, l_linenumber ORDER BY load_date DESC) = 1
),
stock AS (
    SELECT m.month_end, s.* FROM months m JOIN ({one_stock_a_load}) s ON s.load_date <= m.month_end
    QUALIFY row_number() OVER (PARTITION BY month_end, ps_partkey, ps_suppkey ORDER BY load_date DESC) = 1
),
demand AS (
    SELECT month_end, l_partkey, l_suppkey, count(*) AS n, sum(l_quantity) AS quantity
    FROM lines WHERE l_shipdate > month_end GROUP BY ALL
),
short AS (
    SELECT d.*, greatest(d.quantity - coalesce(s.ps_availqty, 0), 0) AS missing
    FROM demand d LEFT JOIN stock s
    ON s.month_end = d.month_end AND s.ps_partkey = d.l_partkey AND s.ps_suppkey = d.l_suppkey
)
SELECT m.month_end, CAST(coalesce(sum(n), 0) AS BIGINT) AS open_lines, coalesce(sum(quantity), 0) AS open_quantity,
       count(n) AS pairs_in_demand, count(*) FILTER (missing > 0) AS pairs_short,
       coalesce(sum(missing), 0) AS short_quantity
FROM months m LEFT JOIN short s ON s.month_end = m.month_end GROUP BY m.month_end
