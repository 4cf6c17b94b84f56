-- Two rows per distinct purchase line, one for each kind of text, with its expanded form and its term.
WITH stacked AS (
    SELECT
        line_id, numero_otm, requested_at, 'reason' AS kind, 'motivo_compra' AS source_column, motivo_compra AS raw_text
    FROM purchases
    UNION
    SELECT line_id, numero_otm, requested_at, 'item', 'item_material_o_servicio', item_material_o_servicio
    FROM purchases
)
SELECT * FROM stacked LEFT JOIN ${interpreted_texts} USING (kind, raw_text)
