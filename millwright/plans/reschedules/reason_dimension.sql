WITH appearances AS (
    SELECT * FROM ${imputed_reschedules}
    WHERE reason IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY reason ORDER BY numero_otm, place) = 1
)
SELECT
    row_number() OVER (ORDER BY numero_otm, place) AS motivo_reprogramacion_id,
    reason AS motivo_reprogramacion_desc,
    src_id AS first_src_id
FROM appearances
