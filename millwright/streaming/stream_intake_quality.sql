SELECT
    recorded_at::DATE - age::INT AS window_start, nombre_faena, count(*) AS n_rows,
    count(*) - count(given_reason) AS n_no_reason,
    count(*) - count(fecha_inicio) AS n_no_start,
    count(*) - count(otm_desc) AS n_unknown_order
FROM (SELECT *, unnest(range(7)) AS age FROM ${maintenance_rows})
LEFT JOIN (SELECT DISTINCT otm_desc FROM orden_man) ON otm_desc = numero_otm
GROUP BY ALL
