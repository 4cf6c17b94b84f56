WITH profiled AS (
    SELECT 'order_history' AS table_name, unnest([
        'nombre_faena', 'codigo_interno', 'actividad', 'estado_actividad', 'fecha_original', 'numero_otm',
        'fecha_inicio', 'motivo_no_cumplimiento'
    ]) AS column_name
    UNION ALL SELECT 'purchases', unnest(['motivo_compra', 'item_material_o_servicio'])
    UNION ALL SELECT 'orden_man', unnest(['otm_id', 'otm_desc'])
),
cells AS (
    SELECT 'order_history' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM order_history) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'purchases', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM purchases) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'orden_man', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM orden_man) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
described AS (
    SELECT
        *, count(cell) OVER (PARTITION BY table_name, column_name, cell) AS repeats,
        regexp_replace(cell, '[\t-\r\x1c-\x1f\x85\pZ]', ' ', 'g') AS spaced
    FROM cells
)
SELECT
    table_name, column_name, count(repeats) AS n_rows, count(repeats) - count(cell) AS n_null,
    count(DISTINCT cell) AS n_distinct, coalesce(max(repeats), 0) AS top_count,
    if(is_text, count(*) FILTER (trim(spaced, ' ') = ''), NULL) AS n_blank,
    if(is_text, count(*) FILTER (trim(spaced, ' ') NOT IN ('', spaced)), NULL) AS n_padded,
    if(is_text, coalesce(max(length(cell)), 0), NULL) AS max_chars
FROM (SELECT *, column_name NOT IN ('fecha_original', 'fecha_inicio', 'otm_id') AS is_text FROM profiled)
LEFT JOIN described USING (table_name, column_name)
GROUP BY table_name, column_name, is_text
