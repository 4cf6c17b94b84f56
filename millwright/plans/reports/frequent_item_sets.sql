WITH items AS (
    SELECT DISTINCT numero_otm, item_term FROM ${tagged_lines} WHERE numero_otm IS NOT NULL AND item_term IS NOT NULL
),
pairs AS (
    SELECT numero_otm, a.item_term || ' ' || b.item_term AS item_set, b.item_term AS last_term, 2 AS set_size
    FROM items a JOIN items b USING (numero_otm)
    WHERE b.item_term > a.item_term
),
triples AS (
    SELECT numero_otm, item_set || ' ' || item_term AS item_set, item_term AS last_term, 3 AS set_size
    FROM pairs JOIN items USING (numero_otm)
    WHERE item_term > pairs.last_term
),
quadruples AS (
    SELECT numero_otm, item_set || ' ' || item_term AS item_set, item_term AS last_term, 4 AS set_size
    FROM triples JOIN items USING (numero_otm)
    WHERE item_term > triples.last_term
)
SELECT item_set, set_size, count(*) AS n_orders, count(*) / (SELECT count(DISTINCT numero_otm) FROM items) AS support
FROM (FROM pairs UNION ALL FROM triples UNION ALL FROM quadruples)
GROUP BY item_set, set_size
HAVING count(*) >= 3 AND 2000 * count(*) >= (SELECT count(DISTINCT numero_otm) FROM items)
