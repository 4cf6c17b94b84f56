WITH reschedules AS (
    SELECT *, count(reason) OVER (PARTITION BY nombre_faena, codigo_interno, reason) AS votes
    FROM ${imputed_reschedules}
    WHERE nombre_faena IS NOT NULL AND codigo_interno IS NOT NULL
)
SELECT
    nombre_faena, codigo_interno,
    (row_number() OVER (PARTITION BY nombre_faena ORDER BY count(*) DESC, codigo_interno))::INT AS site_rank,
    count(*) AS n_reschedules, count(DISTINCT numero_otm) AS n_orders,
    first(reason ORDER BY votes DESC, reason) AS main_reason
FROM reschedules
GROUP BY nombre_faena, codigo_interno
QUALIFY site_rank <= 10
