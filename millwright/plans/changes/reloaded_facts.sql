-- The facts of a full reload after the change feed, without their reason ids.
WITH merged AS ${history_apply_changes}
SELECT * EXCLUDE (motivo_reprogramacion_id) FROM (WITH order_history AS (FROM merged) FROM ${reschedule_star_load})
