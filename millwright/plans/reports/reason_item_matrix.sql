WITH cells AS (
    SELECT reason_term, item_term, count(*) AS n_lines, count(DISTINCT numero_otm) AS n_orders
    FROM ${tagged_lines}
    WHERE reason_term IS NOT NULL AND item_term IS NOT NULL
    GROUP BY ALL
)
SELECT
    *, n_lines / sum(n_lines) OVER (PARTITION BY reason_term) AS item_share,
    item_share / (sum(n_lines) OVER (PARTITION BY item_term) / sum(n_lines) OVER ()) AS lift
FROM cells
