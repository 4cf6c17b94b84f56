-- The words of each document that lie in 10 consecutive words of a benchmark item, or in a whole shorter item.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, is_item, doc_id, item_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id, text FROM documents
          UNION ALL BY NAME
          SELECT true AS is_item, item_id::VARCHAR AS item_id, text FROM benchmark)
),
placed AS (SELECT * EXCLUDE (words), unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS MATERIALIZED (
    SELECT *, list(word) OVER (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM placed
),
phrases AS (SELECT item_id, ahead AS phrase FROM windows WHERE is_item AND (place = 1 OR len(ahead) = 10)),
sized AS (
    SELECT row_id, place, ahead, unnest((SELECT list(DISTINCT len(phrase)) FROM phrases)) AS size
    FROM windows WHERE NOT is_item
),
hits AS (
    SELECT row_id, item_id, unnest(range(place, place + len(phrase))) AS place
    FROM sized JOIN phrases ON phrase = ahead[1:size]
),
found AS (
    SELECT row_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, found.row_id IS NOT NULL AS contaminated
FROM texts LEFT JOIN found ON found.row_id = texts.row_id
WHERE NOT is_item
