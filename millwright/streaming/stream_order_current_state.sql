SELECT
    numero_otm,
    last(estado_actividad ORDER BY recorded_at, src_id) AS estado_actividad,
    last(fecha_inicio ORDER BY recorded_at, src_id) AS fecha_inicio,
    max(recorded_at) AS recorded_at,
    last(given_reason ORDER BY recorded_at, src_id) FILTER (given_reason IS NOT NULL) AS last_reason,
    count(*) - 1 AS n_reschedules
FROM ${maintenance_rows}
GROUP BY numero_otm
