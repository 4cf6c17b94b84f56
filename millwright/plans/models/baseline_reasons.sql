-- The reschedules that the reason model predicts for, with the standard rule's answer from its training rows.
WITH reschedules AS (
    SELECT *, given_reason IS NOT NULL AND recorded_at < DATE '2025-01-01' AS trains FROM ${reschedule_rows}
),
voted AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY actividad, given_reason) AS activity_votes,
        count(*) OVER (PARTITION BY estado_actividad, given_reason) AS status_votes
    FROM reschedules
    WHERE trains
),
activities AS (
    SELECT actividad, first(given_reason ORDER BY activity_votes DESC, given_reason) AS best FROM voted GROUP BY 1
),
statuses AS (
    SELECT estado_actividad, first(given_reason ORDER BY status_votes DESC, given_reason) AS best FROM voted GROUP BY 1
)
SELECT src_id, given_reason, coalesce(activities.best, statuses.best) AS baseline_reason
FROM reschedules LEFT JOIN activities USING (actividad) LEFT JOIN statuses USING (estado_actividad)
WHERE NOT trains
