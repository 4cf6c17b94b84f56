SELECT
    'reprogramacion_otm' AS table_name, otm_id AS row_id, n_reprogramacion,
    concat_ws(
        chr(9), otm_id, n_reprogramacion,
        coalesce(replace(strftime(fecha_inicio, '%Y-%m-%d %H:%M:%S.%f'), '.000000', ''), '\N'),
        motivo_reprogramacion_id
    ) AS raw_line
FROM ${reschedule_star_load}
UNION ALL
SELECT
    table_name, row_id, 0,
    row_id || chr(9)
    || replace(replace(replace(replace(description, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r')
FROM ${database_destination_reload}
WHERE table_name <> 'reprogramacion_otm'
