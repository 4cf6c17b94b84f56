-- The rows of maintenance orders, with their given reason and their place in the order.
SELECT
    *,
    nullif(
        regexp_replace(motivo_no_cumplimiento, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'), ''
    ) AS given_reason,
    row_number() OVER (PARTITION BY numero_otm ORDER BY fecha_inicio NULLS LAST, src_id) AS place
FROM order_history
WHERE numero_otm LIKE 'M%'
