SELECT
    o.otm_id, row_number() OVER (PARTITION BY o.otm_id ORDER BY r.place) AS n_reprogramacion, r.fecha_inicio,
    d.motivo_reprogramacion_id, d.motivo_reprogramacion_desc
FROM ${imputed_reschedules} r
JOIN ${reason_dimension} d ON d.motivo_reprogramacion_desc = r.reason
JOIN orden_man o ON o.otm_desc = r.numero_otm
