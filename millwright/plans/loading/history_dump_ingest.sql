WITH decoded AS (
    SELECT
        dump_line_id, raw_line,
        list_transform(string_split(raw_line, chr(9)), lambda field: if(field = '\N', NULL, coalesce(array_to_string(
            list_transform(regexp_extract_all(field, '(?s)\\[tnr\\]|.'), lambda piece: CASE piece
                WHEN '\t' THEN chr(9) WHEN '\n' THEN chr(10) WHEN '\r' THEN chr(13) WHEN '\\' THEN '\' ELSE piece
            END), ''
        ), ''))) AS fields
    FROM history_dump
),
classified AS (
    SELECT
        dump_line_id,
        CASE
            WHEN coalesce(raw_line, '') = '' THEN 'empty'
            WHEN len(fields) <> 8 THEN 'field_count'
            WHEN fields = [
                'nombre_faena', 'codigo_interno', 'actividad', 'estado_actividad', 'fecha_original', 'numero_otm',
                'fecha_inicio', 'motivo_no_cumplimiento'
            ] THEN 'header'
            WHEN len(list_filter([fields[5], fields[7]], lambda field:
                NOT regexp_full_match(field, '\d{4}-.{14}') OR field LIKE '0000%'
                OR field IS DISTINCT FROM strftime(try_strptime(field, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
            )) > 0 THEN 'bad_timestamp'
            ELSE 'loaded'
        END AS outcome,
        if(outcome = 'loaded', fields, NULL) AS kept
    FROM decoded
)
SELECT
    dump_line_id, outcome, kept[1] AS nombre_faena, kept[2] AS codigo_interno, kept[3] AS actividad,
    kept[4] AS estado_actividad, kept[5]::TIMESTAMP AS fecha_original, kept[6] AS numero_otm,
    kept[7]::TIMESTAMP AS fecha_inicio, kept[8] AS motivo_no_cumplimiento
FROM classified
