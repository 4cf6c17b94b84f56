SELECT *, (row_number() OVER (PARTITION BY kind ORDER BY n_lines DESC, token))::INT AS token_rank
FROM ${termless_words}
WHERE length(token) >= 3
QUALIFY token_rank <= 200
