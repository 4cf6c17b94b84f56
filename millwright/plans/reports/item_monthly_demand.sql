WITH months AS (
    SELECT nombre_faena, item_term, date_trunc('month', requested_at)::DATE AS month_start, count(*) AS n_lines
    FROM ${tagged_lines} LEFT JOIN ${order_first_rows} USING (numero_otm)
    WHERE item_term IS NOT NULL AND requested_at IS NOT NULL
    GROUP BY ALL
)
SELECT
    m.*,
    sum(if(r.month_start = m.month_start - INTERVAL 1 MONTH, r.n_lines, 0))::BIGINT AS previous_month_lines,
    sum(r.n_lines)::BIGINT AS three_month_lines
FROM months m
JOIN months r
    ON r.nombre_faena IS NOT DISTINCT FROM m.nombre_faena AND r.item_term = m.item_term
    AND r.month_start BETWEEN m.month_start - INTERVAL 2 MONTH AND m.month_start
GROUP BY ALL
