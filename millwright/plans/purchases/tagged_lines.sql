-- Each distinct purchase line with both its terms.
WITH texts AS ${interpreted_texts}
SELECT DISTINCT p.*, r.term AS reason_term, i.term AS item_term
FROM purchases p
LEFT JOIN texts r ON r.kind = 'reason' AND r.raw_text = p.motivo_compra
LEFT JOIN texts i ON i.kind = 'item' AND i.raw_text = p.item_material_o_servicio
