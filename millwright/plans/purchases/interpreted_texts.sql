-- Each distinct text of each kind with its expanded form and its term.
WITH texts AS (
    SELECT 'reason' AS kind, motivo_compra AS raw_text FROM purchases
    UNION
    SELECT 'item', item_material_o_servicio FROM purchases
),
vocabularies AS (SELECT kind, list(term) AS terms FROM ${default_terms} GROUP BY kind)
SELECT
    kind, raw_text, expanded,
    list_filter(string_split(expanded, ' '), lambda token: list_contains(terms, token))[1] AS term
FROM texts JOIN ${expand_abbreviations} USING (raw_text) JOIN vocabularies USING (kind)
