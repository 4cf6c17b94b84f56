WITH merged AS ${history_apply_changes}
SELECT
    motivo_reprogramacion_desc, o.motivo_reprogramacion_id AS old_id, n.motivo_reprogramacion_id AS new_id,
    CASE
        WHEN old_id IS NULL THEN 'added'
        WHEN new_id IS NULL THEN 'removed'
        WHEN old_id = new_id THEN 'same'
        ELSE 'renumbered'
    END AS change_kind
FROM ${reason_dimension} o
FULL JOIN (WITH order_history AS (FROM merged) FROM ${reason_dimension}) n USING (motivo_reprogramacion_desc)
