SELECT
    otm_id, n_reprogramacion,
    CASE WHEN o.otm_id IS NULL THEN 'added' WHEN n.otm_id IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
    o.fecha_inicio AS old_start, n.fecha_inicio AS new_start,
    o.motivo_reprogramacion_desc AS old_reason, n.motivo_reprogramacion_desc AS new_reason
FROM ${reschedule_star_load} o FULL JOIN ${reloaded_facts} n USING (otm_id, n_reprogramacion)
WHERE old_start IS DISTINCT FROM new_start OR old_reason IS DISTINCT FROM new_reason
