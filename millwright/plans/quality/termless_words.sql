SELECT kind, token, count(DISTINCT line_id) AS n_lines
FROM (SELECT kind, line_id, unnest(string_split(expanded, ' ')) AS token FROM ${line_texts} WHERE term IS NULL)
WHERE regexp_full_match(token, '\pL+')
GROUP BY kind, token
