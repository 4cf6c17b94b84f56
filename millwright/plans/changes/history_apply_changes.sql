WITH versions AS (
    SELECT *, 'I' AS op FROM order_history
    UNION ALL BY NAME
    SELECT * FROM history_changes WHERE src_id IS NOT NULL AND op IN ('I', 'U', 'D')
)
SELECT
    src_id, nombre_faena, codigo_interno, actividad, estado_actividad, fecha_original, numero_otm, fecha_inicio,
    motivo_no_cumplimiento
FROM versions
QUALIFY row_number() OVER (PARTITION BY src_id ORDER BY change_id DESC NULLS LAST) = 1 AND op <> 'D'
