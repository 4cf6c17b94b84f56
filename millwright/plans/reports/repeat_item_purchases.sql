WITH needs AS (
    SELECT numero_otm, item_term, codigo_interno, min(requested_at) AS needed_at
    FROM ${tagged_lines} JOIN ${order_first_rows} USING (numero_otm)
    WHERE item_term IS NOT NULL AND requested_at IS NOT NULL AND codigo_interno IS NOT NULL
    GROUP BY ALL
)
SELECT *, lag(numero_otm) OVER w AS previous_order, needed_at::DATE - (lag(needed_at) OVER w)::DATE AS gap_days
FROM needs
WINDOW w AS (PARTITION BY codigo_interno, item_term ORDER BY needed_at, numero_otm)
QUALIFY gap_days <= 30
