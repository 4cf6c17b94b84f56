WITH lines AS (SELECT * FROM ${tagged_lines} WHERE coalesce(motivo_compra, item_material_o_servicio) IS NOT NULL),
texts AS (
    SELECT *, 'reason' AS kind, motivo_compra AS raw_text, reason_term AS term FROM lines
    UNION ALL
    SELECT *, 'item', item_material_o_servicio, item_term FROM lines
)
SELECT
    kind,
    if(raw_text IS NULL, 'missing', coalesce(rejection, if(term IS NULL, 'no_term', 'kept'))) AS outcome,
    count(DISTINCT [motivo_compra, item_material_o_servicio]) AS n_pairs,
    count(*) AS n_lines
FROM texts LEFT JOIN ${cleaned_purchase_texts} USING (raw_text)
GROUP BY ALL
