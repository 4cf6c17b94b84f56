WITH reschedules AS (
    SELECT *
    FROM (SELECT DISTINCT year(recorded_at)::INT AS load_year FROM order_history)
    JOIN ${maintenance_rows} ON year(recorded_at) <= load_year
    QUALIFY row_number() OVER (PARTITION BY load_year, numero_otm ORDER BY place) > 1
),
voted AS (
    SELECT
        *,
        count(given_reason) OVER (PARTITION BY load_year, actividad, given_reason) AS activity_votes,
        count(given_reason) OVER (PARTITION BY load_year, estado_actividad, given_reason) AS status_votes
    FROM reschedules
),
filled AS (
    SELECT
        load_year, numero_otm, place,
        coalesce(
            given_reason,
            if(actividad IS NULL, NULL, first_value(given_reason) OVER by_activity),
            if(estado_actividad IS NULL, NULL, first_value(given_reason) OVER by_status)
        ) AS reason
    FROM voted
    WINDOW
        by_activity AS (PARTITION BY load_year, actividad ORDER BY activity_votes DESC, given_reason),
        by_status AS (PARTITION BY load_year, estado_actividad ORDER BY status_votes DESC, given_reason)
),
additions AS (
    SELECT * FROM filled
    WHERE reason IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY reason ORDER BY load_year, numero_otm, place) = 1
)
SELECT
    row_number() OVER (ORDER BY load_year, numero_otm, place) AS motivo_reprogramacion_id,
    reason AS motivo_reprogramacion_desc,
    load_year
FROM additions
