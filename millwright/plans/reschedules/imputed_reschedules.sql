-- The reschedules with all their columns, their given or filled reason and its origin.
WITH modes AS ${reason_modes}
SELECT
    r.*,
    coalesce(r.given_reason, a.mode_reason, s.mode_reason) AS reason,
    CASE
        WHEN r.given_reason IS NOT NULL THEN 'given'
        WHEN a.mode_reason IS NOT NULL THEN 'activity'
        WHEN s.mode_reason IS NOT NULL THEN 'status'
        ELSE 'unresolved'
    END AS origin
FROM ${reschedule_rows} r
LEFT JOIN modes a ON a.group_kind = 'activity' AND a.group_value = r.actividad
LEFT JOIN modes s ON s.group_kind = 'status' AND s.group_value = r.estado_actividad
