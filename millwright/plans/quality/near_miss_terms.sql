-- The distance function counts bytes. Terms are ASCII, so any other letter may stand in as one odd byte.
SELECT
    kind, token, term,
    CASE
        WHEN token IN (term || 's', term || 'es') THEN 'plural'
        WHEN starts_with(term, token) THEN 'cut_off'
        WHEN damerau_levenshtein(regexp_replace(token, '[^a-z]', '#', 'g'), term) = 1 THEN 'typo'
    END AS relation,
    n_lines
FROM ${termless_words} JOIN ${default_terms} USING (kind)
WHERE length(token) >= 4 AND relation IS NOT NULL
