WITH texts AS ${cleaned_purchase_texts},
words AS (
    SELECT
        md5(raw_text) AS text_key, unnest(string_split(normalized, ' ')) AS abbreviation,
        generate_subscripts(string_split(normalized, ' '), 1) AS place
    FROM texts
),
rejoined AS (
    SELECT text_key, string_agg(coalesce(expansion, abbreviation), ' ' ORDER BY place) AS expanded
    FROM words LEFT JOIN ${default_abbreviations} USING (abbreviation)
    GROUP BY text_key
)
SELECT raw_text, expanded FROM texts LEFT JOIN rejoined ON text_key = md5(raw_text)
