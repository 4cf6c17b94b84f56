WITH numbers AS (
    SELECT numero_otm AS order_number, src_id, NULL AS otm_id FROM order_history
    UNION ALL
    SELECT otm_desc, NULL, otm_id FROM orden_man
),
counted AS (
    SELECT
        order_number, count(src_id) AS history_rows, count(otm_id) AS lookup_rows, min(otm_id) AS otm_id,
        regexp_replace(lower(order_number), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS loose
    FROM numbers
    GROUP BY order_number
)
SELECT
    order_number,
    CASE WHEN lookup_rows = 0 THEN 'missing' WHEN lookup_rows > 1 THEN 'ambiguous' ELSE 'unused' END AS problem,
    history_rows, lookup_rows, if(lookup_rows = 0, min(otm_id) OVER (PARTITION BY loose), NULL) AS near_otm_id
FROM counted
QUALIFY order_number LIKE 'M%' AND (lookup_rows <> 1 OR history_rows = 0)
