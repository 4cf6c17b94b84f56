-- Normalizes the column raw_text of a table raw_texts that the using statement defines, and names the rule
-- that rejects a text. In the lowered text, capital A and Z mark where each word begins and ends.
WITH lowered AS (
    SELECT
        raw_text,
        trim(regexp_replace(lower(raw_text), '[\t-\r\x1c-\x1f\x85\pZ]', ' ', 'g'), ' ') AS lowered
    FROM raw_texts
),
marked AS (SELECT *, regexp_replace(lowered, '[\pL\pN_]+', 'A\0Z', 'g') AS body FROM lowered),
no_dates AS (
    SELECT * REPLACE (regexp_replace(body, 'A\p{Nd}{1,2}Z[-/]A\p{Nd}{1,2}Z[-/]A\p{Nd}{2,4}Z', '', 'g') AS body)
    FROM marked
),
no_codes AS (SELECT * REPLACE (regexp_replace(body, 'A[a-z]{2}Z-A\p{Nd}{1,3}Z', '', 'g') AS body) FROM no_dates),
no_orders AS (SELECT * REPLACE (regexp_replace(body, 'A[mr]\p{Nd}{7}Z|[AZ]', '', 'g') AS body) FROM no_codes),
no_quantity AS (SELECT * REPLACE (regexp_replace(body, '^ *-?\p{Nd}+ +', '') AS body) FROM no_orders),
no_bullet AS (SELECT * REPLACE (regexp_replace(body, '^-', '') AS body) FROM no_quantity),
plain AS (
    SELECT *, trim(regexp_replace(translate(body, 'áéíóúñ', 'aeioun'), '[^\pL\pN_-]+', ' ', 'g'), ' ') AS words
    FROM no_bullet
)
SELECT
    raw_text,
    CASE
        WHEN regexp_full_match(lowered, '\p{Nd}{6,}[a-z]?') THEN 'part_number'
        WHEN regexp_full_match(trim(body, ' '), '-?\p{Nd}+k?m?') THEN 'bare_number'
        WHEN length(words) < 3 THEN 'too_short'
        WHEN regexp_full_match(words, '[a-z] [a-z]') THEN 'two_letters'
    END AS rejection,
    if(rejection IS NULL, words, NULL) AS normalized
FROM plain
