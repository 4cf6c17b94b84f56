WITH words AS (
    SELECT
        line_id, source_column, kind AS text_kind, unnest(string_split(expanded, ' ')) AS term,
        generate_subscripts(string_split(expanded, ' '), 1)::INT AS token_pos
    FROM ${line_texts}
)
SELECT
    line_id, source_column, token_pos, term, kind,
    kind = text_kind AND token_pos = min(token_pos) OVER (PARTITION BY line_id, source_column, kind) AS is_principal
FROM words JOIN ${default_terms} USING (term)
