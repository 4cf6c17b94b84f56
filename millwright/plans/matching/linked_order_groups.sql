WITH RECURSIVE mentions AS (
    SELECT
        numero_otm,
        upper(unnest(regexp_extract_all(concat_ws(' ', motivo_compra, item_material_o_servicio), '[\pL\pN_]+'))) AS word
    FROM purchases
    WHERE regexp_full_match(numero_otm, '[MR]\d{7,}')
),
links AS (
    SELECT DISTINCT unnest([numero_otm, word]) AS here, unnest([word, numero_otm]) AS there
    FROM mentions
    WHERE regexp_full_match(word, '[MR]\d{7,}') AND word <> numero_otm
),
reach AS (
    SELECT here AS order_number, here AS member FROM links
    UNION
    SELECT order_number, there FROM reach JOIN links ON here = member
)
SELECT
    order_number, min(member) AS group_order, count(*) AS group_size,
    coalesce(sum(n_reschedules), 0)::BIGINT AS group_reschedules
FROM reach
LEFT JOIN (SELECT numero_otm, count(*) AS n_reschedules FROM ${reschedule_rows} GROUP BY ALL) ON numero_otm = member
GROUP BY order_number
