WITH delays AS (
    SELECT r.reason, r.fecha_inicio::DATE - earlier.fecha_inicio::DATE AS delay
    FROM ${imputed_reschedules} r
    JOIN ${maintenance_rows} earlier ON earlier.numero_otm = r.numero_otm AND earlier.place = r.place - 1
)
SELECT
    reason, count(*) AS n_reschedules, count(delay) AS n_measured, sum(delay)::BIGINT AS total_days,
    median(delay) AS median_days, max(delay) AS max_days
FROM delays
GROUP BY reason
