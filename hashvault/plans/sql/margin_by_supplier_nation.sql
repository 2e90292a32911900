WITH lines AS (
    SELECT *, row_number() OVER () AS id FROM (
        SELECT * FROM ({one_line_a_load})
        QUALIFY row_number() OVER (PARTITION BY l_orderkey, l_linenumber ORDER BY load_date DESC) = 1)
),
dated AS (
    SELECT o_orderkey, o_orderdate FROM ({one_order_a_load})
    QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY load_date DESC) = 1
),
costed AS (
    SELECT l.*, o_orderdate, CASE WHEN o_orderdate IS NOT NULL THEN ps_supplycost END AS unit_cost
    FROM lines l LEFT JOIN dated ON o_orderkey = l_orderkey
    LEFT JOIN ({one_stock_a_load}) s ON ps_partkey = l_partkey AND ps_suppkey = l_suppkey
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY coalesce(s.load_date <= o_orderdate, false) DESC,
        CASE WHEN s.load_date <= o_orderdate THEN s.load_date END DESC, s.load_date) = 1
),
suppliers AS (
    SELECT s_suppkey, s_nationkey FROM ({one_supplier_a_load})
    QUALIFY row_number() OVER (PARTITION BY s_suppkey ORDER BY load_date DESC) = 1
),
nations AS (
    SELECT n_nationkey, n_name FROM ({one_nation_a_load})
    QUALIFY row_number() OVER (PARTITION BY n_nationkey ORDER BY load_date DESC) = 1
),
totals AS (
    SELECT n_name AS nation_name, CAST(year(o_orderdate) AS INTEGER) AS order_year, count(*) AS line_count,
           count(*) - count(unit_cost) AS uncosted_lines, sum(l_extendedprice * (1 - l_discount)) AS revenue,
           sum(coalesce(l_quantity * unit_cost, 0)) AS cost
    FROM costed LEFT JOIN suppliers ON s_suppkey = l_suppkey LEFT JOIN nations ON n_nationkey = s_nationkey
    GROUP BY ALL
)
SELECT *, revenue - cost AS margin FROM totals
