WITH overrides AS (
    SELECT abbreviation, min(expansion) AS expansion
    FROM extra_abbreviations
    WHERE abbreviation <> '' AND expansion <> ''
    GROUP BY abbreviation
),
entries AS (SELECT kind, term FROM ${default_terms} UNION SELECT kind, term FROM extra_terms WHERE term <> ''),
words AS (
    SELECT
        md5(raw_text) AS text_key, unnest(string_split(normalized, ' ')) AS abbreviation,
        generate_subscripts(string_split(normalized, ' '), 1) AS place
    FROM ${cleaned_purchase_texts}
),
rejoined AS (
    SELECT
        text_key,
        ' ' || string_agg(coalesce(o.expansion, d.expansion, abbreviation), ' ' ORDER BY place) || ' ' AS padded
    FROM words LEFT JOIN overrides o USING (abbreviation) LEFT JOIN ${default_abbreviations} d USING (abbreviation)
    GROUP BY text_key
),
best AS (
    SELECT text_key, kind, first(term ORDER BY strpos(padded, ' ' || term || ' '), length(term) DESC) AS new_term
    FROM rejoined JOIN entries ON contains(padded, ' ' || term || ' ')
    GROUP BY text_key, kind
)
SELECT t.kind, raw_text, term AS default_term, new_term
FROM ${interpreted_texts} t LEFT JOIN best ON best.kind = t.kind AND text_key = md5(raw_text)
