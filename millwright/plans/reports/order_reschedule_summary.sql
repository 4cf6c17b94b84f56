WITH orders AS (
    SELECT
        numero_otm, count(*) - 1 AS n_reschedules, min(fecha_original) AS original_date,
        min(fecha_inicio) AS first_start, max(fecha_inicio) AS last_start
    FROM ${maintenance_rows}
    GROUP BY numero_otm
)
SELECT o.*, last_start::DATE - original_date::DATE AS slip_days, r.reason AS last_reason
FROM orders o
LEFT JOIN ${imputed_reschedules} r ON r.numero_otm = o.numero_otm AND r.place = o.n_reschedules + 1
