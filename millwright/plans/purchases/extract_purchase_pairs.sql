SELECT motivo_compra, item_material_o_servicio
FROM purchases
WHERE coalesce(motivo_compra, item_material_o_servicio) IS NOT NULL
GROUP BY ALL
