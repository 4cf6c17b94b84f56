WITH reasons AS (
    SELECT motivo_reprogramacion_desc, count(otm_id) AS n_facts, count(DISTINCT otm_id) AS n_orders
    FROM ${reason_dimension} LEFT JOIN ${reschedule_star_load} USING (motivo_reprogramacion_desc)
    GROUP BY ALL
)
SELECT
    *, row_number() OVER ranking AS reason_rank,
    n_facts / nullif(sum(n_facts) OVER (), 0) AS fact_share,
    sum(n_facts) OVER ranking / nullif(sum(n_facts) OVER (), 0) AS cumulative_share
FROM reasons
WINDOW ranking AS (ORDER BY n_facts DESC, motivo_reprogramacion_desc)
