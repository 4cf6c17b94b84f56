-- The facts as long as the lookup is that of the first load.
SELECT otm_id, n_reprogramacion, otm_desc AS numero_otm, fecha_inicio, motivo_reprogramacion_id, false AS was_held
FROM ${reschedule_star_load} JOIN orden_man USING (otm_id)
