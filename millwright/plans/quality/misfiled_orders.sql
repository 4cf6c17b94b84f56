WITH skipped AS (
    SELECT
        numero_otm, count(*) AS n_rows,
        upper(trim(regexp_replace(numero_otm, '[\t-\r\x1c-\x1f\x85\pZ]', ' ', 'g'), ' ')) AS order_number
    FROM order_history
    WHERE numero_otm NOT LIKE 'M%'
    GROUP BY numero_otm
)
SELECT *, (SELECT min(otm_id) FROM orden_man WHERE otm_desc = order_number) AS otm_id
FROM skipped
WHERE regexp_full_match(order_number, 'M\d{7,}')
