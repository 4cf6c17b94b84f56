-- The distance function counts bytes, so each letter beyond ASCII stands in as a capital, which no form holds.
WITH RECURSIVE raw_texts AS (
    SELECT given_reason AS raw_text, count(*) AS n_rows FROM ${reschedule_rows} WHERE given_reason NOTNULL GROUP BY ALL
),
reasons AS (SELECT raw_text AS reason, n_rows, normalized FROM raw_texts JOIN ${cleaned_texts} USING (raw_text)),
wide_letters AS (SELECT DISTINCT unnest(regexp_extract_all(normalized, '[^ -~]')) AS letter FROM reasons),
forms AS (
    SELECT
        normalized, row_number() OVER (ORDER BY normalized) AS id,
        translate(
            normalized, (SELECT coalesce(string_agg(letter, ''), '') FROM wide_letters), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
        ) AS narrow
    FROM (SELECT DISTINCT normalized FROM reasons WHERE normalized IS NOT NULL)
),
links AS (
    SELECT a.id AS here, b.id AS there
    FROM forms a JOIN forms b ON length(b.narrow) BETWEEN length(a.narrow) - 2 AND length(a.narrow) + 2
    WHERE CASE
        WHEN a.id <> b.id AND least(length(a.narrow), length(b.narrow)) >= 10 THEN levenshtein(a.narrow, b.narrow) <= 2
    END
),
reach AS (SELECT id, id AS member FROM forms UNION SELECT id, there FROM reach JOIN links ON here = member)
SELECT
    reason, n_rows,
    first_value(reason) OVER (own ORDER BY n_rows DESC, reason) AS canonical_reason,
    count(*) OVER own AS n_variants,
    (sum(n_rows) OVER own)::BIGINT AS cluster_rows
FROM reasons
LEFT JOIN forms USING (normalized)
LEFT JOIN (SELECT id, min(member) AS cluster_id FROM reach GROUP BY id) USING (id)
WINDOW own AS (PARTITION BY cluster_id, if(normalized IS NULL, reason, NULL))
