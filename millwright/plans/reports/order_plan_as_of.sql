WITH months AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min(recorded_at)), max(recorded_at), INTERVAL 1 MONTH)))
        AS month_end
    FROM ${maintenance_rows}
),
sites AS (
    SELECT numero_otm, recorded_at AS valid_from, last(nombre_faena ORDER BY src_id) AS nombre_faena
    FROM ${maintenance_rows} GROUP BY ALL
),
standing AS (
    SELECT * FROM ${order_schedule_versions} JOIN sites USING (numero_otm, valid_from)
    JOIN months ON valid_from::DATE <= month_end
    QUALIFY version_no = max(version_no) OVER (PARTITION BY numero_otm, month_end)
)
SELECT
    month_end, nombre_faena, estado_actividad, count(*) AS n_orders,
    count(*) FILTER (fecha_inicio::DATE <= month_end) AS n_due,
    count(*) FILTER (fecha_inicio::DATE > month_end) AS n_ahead,
    count(*) FILTER (fecha_inicio IS NULL) AS n_undated
FROM standing
GROUP BY month_end, nombre_faena, estado_actividad
