WITH pairs AS ${tag_purchase_pairs},
counts AS (
    SELECT
        'reason' AS kind, count(motivo_compra) AS n_before, count(motivo_compra_limpio) AS n_after,
        count(DISTINCT motivo_compra_limpio) AS n_terms
    FROM pairs
    UNION ALL
    SELECT 'item', count(item_material_o_servicio), count(item_limpio), count(DISTINCT item_limpio) FROM pairs
)
SELECT kind, n_before, n_after, n_before - n_after AS n_discarded, n_terms FROM counts
