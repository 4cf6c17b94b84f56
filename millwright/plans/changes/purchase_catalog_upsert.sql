SELECT
    if(kind = 'reason', 'motivo_compra', 'item') AS catalog_name,
    row_number() OVER (PARTITION BY kind ORDER BY min(year(requested_at)) NULLS LAST, term) AS term_id,
    term, min(year(requested_at))::INT AS load_year, count(*) AS n_lines
FROM ${line_texts}
WHERE term IS NOT NULL
GROUP BY kind, term
