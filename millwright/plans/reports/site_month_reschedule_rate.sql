WITH orders AS (
    SELECT nombre_faena, date_trunc('month', fecha_inicio)::DATE AS month_start, n_reschedules AS n
    FROM ${order_first_rows}
    WHERE numero_otm LIKE 'M%'
)
SELECT
    CASE grouping(nombre_faena, month_start) WHEN 0 THEN 'site_month' WHEN 1 THEN 'site' ELSE 'all' END AS grain,
    nombre_faena, month_start, count(*) AS n_orders, count(*) FILTER (n > 0) AS n_rescheduled,
    sum(n)::BIGINT AS n_reschedules, n_rescheduled / n_orders AS reschedule_rate
FROM orders
GROUP BY ROLLUP (nombre_faena, month_start)
HAVING count(*) > 0
