-- The first row of each order of any prefix, with the order's number of reschedules and its last start.
SELECT *, count(*) OVER own - 1 AS n_reschedules, max(fecha_inicio) OVER own AS last_start
FROM order_history
WINDOW own AS (PARTITION BY numero_otm)
QUALIFY row_number() OVER (own ORDER BY fecha_inicio NULLS LAST, src_id) = 1
