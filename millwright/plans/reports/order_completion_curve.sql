WITH orders AS (
    SELECT
        first(nombre_faena ORDER BY recorded_at, src_id) AS nombre_faena, min(recorded_at) AS opened,
        min(recorded_at) FILTER (lower(estado_actividad) = 'realizada') AS done
    FROM ${maintenance_rows} GROUP BY numero_otm
),
aged AS (
    SELECT *, coalesce(done, (SELECT max(recorded_at) FROM order_history))::DATE - opened::DATE AS age_days FROM orders
),
ages AS (
    SELECT
        nombre_faena, age_days,
        (sum(count(*)) OVER (PARTITION BY nombre_faena ORDER BY age_days DESC))::BIGINT AS n_at_risk,
        count(done) AS n_completed, count(*) - count(done) AS n_unfinished
    FROM aged GROUP BY nombre_faena, age_days
)
SELECT *, product(1 - n_completed / n_at_risk) OVER (PARTITION BY nombre_faena ORDER BY age_days) AS open_share
FROM ages
