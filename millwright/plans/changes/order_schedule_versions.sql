WITH saves AS (
    SELECT * FROM ${maintenance_rows} QUALIFY src_id = max(src_id) OVER (PARTITION BY numero_otm, recorded_at)
),
changes AS (
    SELECT * FROM saves
    WINDOW saving AS (PARTITION BY numero_otm ORDER BY recorded_at)
    QUALIFY
        row_number() OVER saving = 1
        OR fecha_inicio IS DISTINCT FROM lag(fecha_inicio) OVER saving
        OR estado_actividad IS DISTINCT FROM lag(estado_actividad) OVER saving
)
SELECT
    numero_otm, row_number() OVER changing AS version_no, fecha_inicio, estado_actividad,
    recorded_at AS valid_from, lead(recorded_at) OVER changing AS valid_to
FROM changes
WINDOW changing AS (PARTITION BY numero_otm ORDER BY recorded_at)
