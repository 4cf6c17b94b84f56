WITH mentions AS (
    SELECT DISTINCT line_id, kind AS text_kind, term AS chosen, unnest(string_split(expanded, ' ')) AS token
    FROM ${line_texts}
)
SELECT
    kind, term,
    count(*) FILTER (text_kind = kind AND chosen = term) AS n_chosen,
    count(*) FILTER (text_kind = kind AND chosen <> term) AS n_hidden,
    count(*) FILTER (text_kind <> kind) AS n_other_column
FROM ${default_terms} LEFT JOIN mentions ON token = term
GROUP BY kind, term
