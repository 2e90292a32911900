WITH sat AS ({sat_order_order_details}),
months AS (
    SELECT last_day(CAST(m AS DATE)) AS known_at
    FROM generate_series(TIMESTAMP '1992-01-01', TIMESTAMP '1998-12-01', INTERVAL 1 MONTH) t(m)
),
known AS (
    SELECT known_at, date_trunc('month', orderdate) AS order_month, totalprice
    FROM months JOIN sat ON load_date <= known_at
    QUALIFY row_number() OVER (PARTITION BY known_at, order_pk ORDER BY load_date DESC) = 1
),
grid AS (
    SELECT DISTINCT CAST(date_trunc('month', orderdate) AS DATE) AS order_month, known_at FROM sat, months
    WHERE known_at >= date_trunc('month', orderdate)
),
totals AS (
    SELECT g.order_month, g.known_at, count(k.known_at) AS order_count, coalesce(sum(totalprice), 0) AS revenue
    FROM grid g LEFT JOIN known k ON k.order_month = g.order_month AND k.known_at = g.known_at GROUP BY ALL
)
SELECT *, revenue - coalesce(lag(revenue) OVER (PARTITION BY order_month ORDER BY known_at), 0) AS change FROM totals
