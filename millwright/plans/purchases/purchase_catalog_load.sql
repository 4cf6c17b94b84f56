SELECT
    if(kind = 'reason', 'motivo_compra', 'item') AS catalog_name,
    row_number() OVER (PARTITION BY kind ORDER BY term) AS term_id,
    term
FROM (SELECT DISTINCT kind, term FROM ${interpreted_texts} WHERE term IS NOT NULL)
