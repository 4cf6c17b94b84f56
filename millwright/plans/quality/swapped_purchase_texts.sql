WITH crosswise AS (
    SELECT line_id, item_material_o_servicio AS motivo_compra, lines.motivo_compra AS item_material_o_servicio
    FROM ${tagged_lines} lines
    WHERE reason_term IS NULL AND item_term IS NULL
)
SELECT line_id, reason_term AS motivo_compra_limpio, item_term AS item_limpio
FROM (WITH purchases AS (FROM crosswise) FROM ${tagged_lines})
WHERE reason_term IS NOT NULL AND item_term IS NOT NULL
