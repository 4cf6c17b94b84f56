SELECT DISTINCT motivo_compra, item_material_o_servicio, reason_term AS motivo_compra_limpio, item_term AS item_limpio
FROM ${tagged_lines}
WHERE coalesce(motivo_compra, item_material_o_servicio) IS NOT NULL
