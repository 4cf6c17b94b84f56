WITH steps AS (
    SELECT
        motivo_reprogramacion_desc AS from_reason,
        lead(motivo_reprogramacion_desc) OVER (PARTITION BY otm_id ORDER BY n_reprogramacion) AS to_reason
    FROM ${reschedule_star_load}
)
SELECT *, count(*) AS n_transitions, count(*) / sum(count(*)) OVER (PARTITION BY from_reason) AS probability
FROM steps
GROUP BY from_reason, to_reason
