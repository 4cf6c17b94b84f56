-- The orders that the risk and slip models predict for, with what really became of them.
SELECT
    numero_otm, count(*) > 1 AS was_rescheduled,
    coalesce(max(fecha_inicio)::DATE - min(fecha_inicio)::DATE, 0) AS moved_days
FROM ${maintenance_rows}
GROUP BY numero_otm
HAVING min(recorded_at) >= DATE '2025-01-01'
