WITH catalogs AS ${purchase_catalog_load}
SELECT
    line_id, (SELECT min(otm_id) FROM orden_man WHERE otm_desc = l.numero_otm) AS otm_id,
    r.term_id AS motivo_compra_id, i.term_id AS item_id, requested_at
FROM ${tagged_lines} l
LEFT JOIN catalogs r ON r.catalog_name = 'motivo_compra' AND r.term = l.reason_term
LEFT JOIN catalogs i ON i.catalog_name = 'item' AND i.term = l.item_term
WHERE coalesce(motivo_compra, item_material_o_servicio) IS NOT NULL
