SELECT
    src_id, numero_otm, fecha_inicio, recorded_at,
    max(fecha_inicio) OVER earlier AS latest_known_start,
    fecha_inicio < min(fecha_inicio) OVER earlier AS displaces_first
FROM ${maintenance_rows}
WINDOW earlier AS (PARTITION BY numero_otm ORDER BY recorded_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
QUALIFY fecha_inicio < latest_known_start
