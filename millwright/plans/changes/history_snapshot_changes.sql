WITH stored AS (SELECT * EXCLUDE (recorded_at) FROM order_history),
sides AS (SELECT 'D' AS op, * FROM stored UNION ALL BY NAME SELECT 'I' AS op, * FROM ${history_apply_changes}),
copies AS (
    SELECT *, row_number() OVER (PARTITION BY op, content ORDER BY src_id) AS copy
    FROM (
        SELECT *, struct_pack(nombre_faena, codigo_interno, actividad, estado_actividad, fecha_original, numero_otm,
                              fecha_inicio, motivo_no_cumplimiento) AS content
        FROM sides
    )
),
unpaired AS (SELECT * FROM copies QUALIFY count(*) OVER (PARTITION BY content, copy) = 1)
SELECT
    op, if(op = 'D', src_id, NULL) AS old_src_id,
    if(op = 'I', (SELECT coalesce(max(src_id), 0) FROM stored), NULL) + row_number() OVER (
        PARTITION BY op
        ORDER BY nombre_faena NULLS FIRST, codigo_interno NULLS FIRST, actividad NULLS FIRST,
                 estado_actividad NULLS FIRST, fecha_original NULLS FIRST, numero_otm NULLS FIRST,
                 fecha_inicio NULLS FIRST, motivo_no_cumplimiento NULLS FIRST
    ) AS new_src_id,
    content.*
FROM unpaired
