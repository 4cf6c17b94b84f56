WITH tied AS (
    SELECT * FROM ${maintenance_rows}
    QUALIFY rank() OVER (PARTITION BY numero_otm ORDER BY fecha_inicio NULLS LAST) = 1
)
SELECT
    numero_otm, min(fecha_inicio) AS first_start, count(*) AS n_tied, min(src_id) AS dropped_src_id,
    count(DISTINCT [actividad, estado_actividad, given_reason]) > 1 AS choice_matters
FROM tied
GROUP BY numero_otm
HAVING count(*) > 1
