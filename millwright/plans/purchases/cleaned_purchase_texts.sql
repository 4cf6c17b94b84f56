WITH raw_texts AS (
    SELECT motivo_compra AS raw_text FROM purchases UNION SELECT item_material_o_servicio FROM purchases
)
SELECT * FROM ${cleaned_texts} WHERE raw_text IS NOT NULL
