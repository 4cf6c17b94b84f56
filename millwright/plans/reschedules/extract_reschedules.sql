SELECT
    src_id, nombre_faena, codigo_interno AS equipo_desc, actividad, estado_actividad, fecha_original,
    numero_otm AS otm_desc, fecha_inicio, motivo_no_cumplimiento AS motivo_reprogramacion_desc,
    row_number() OVER (ORDER BY numero_otm, place) AS sort_pos
FROM ${reschedule_rows}
