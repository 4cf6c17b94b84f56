SELECT
    src_id, numero_otm, fecha_inicio,
    min(src_id) OVER (PARTITION BY numero_otm, fecha_inicio) AS same_date_as,
    nullif(min(src_id) OVER same_fields, src_id) AS copy_of
FROM ${maintenance_rows}
WINDOW same_fields AS (
    PARTITION BY
        nombre_faena, codigo_interno, actividad, estado_actividad, fecha_original, numero_otm, fecha_inicio,
        motivo_no_cumplimiento
)
QUALIFY src_id > same_date_as
