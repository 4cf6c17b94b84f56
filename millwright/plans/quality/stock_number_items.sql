WITH mentions AS (
    SELECT DISTINCT line_id, raw_text, term, unnest(regexp_extract_all(raw_text, '[\pL\pN_]+')) AS stock_number
    FROM ${line_texts}
    WHERE kind = 'item' AND regexp_matches(raw_text, '\d{6}')
),
meanings AS (
    SELECT stock_number, term, count(*) AS votes
    FROM mentions
    WHERE term IS NOT NULL AND regexp_full_match(stock_number, '\d{6,}')
    GROUP BY stock_number, term
    QUALIFY count(*) >= 2 AND 2 * count(*) > sum(count(*)) OVER (PARTITION BY stock_number)
)
SELECT raw_text, count(*) AS n_lines, stock_number, meanings.term, votes
FROM mentions JOIN meanings USING (stock_number)
WHERE mentions.term IS NULL
GROUP BY raw_text, stock_number, meanings.term, votes
QUALIFY row_number() OVER (PARTITION BY raw_text ORDER BY votes DESC, stock_number) = 1
