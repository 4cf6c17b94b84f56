WITH stays AS (
    SELECT nombre_faena, fecha_inicio::DATE AS entered_on, last_start::DATE AS left_on
    FROM ${order_first_rows}
    WHERE numero_otm LIKE 'M%' AND entered_on < left_on
),
days AS (SELECT nombre_faena, entered_on AS backlog_date FROM stays UNION SELECT nombre_faena, left_on FROM stays)
SELECT
    d.nombre_faena, backlog_date,
    count(*) FILTER (entered_on = backlog_date) AS n_entered,
    count(*) FILTER (left_on = backlog_date) AS n_left,
    count(*) FILTER (left_on > backlog_date) AS n_waiting
FROM days d
JOIN stays s ON s.nombre_faena IS NOT DISTINCT FROM d.nombre_faena AND backlog_date BETWEEN entered_on AND left_on
GROUP BY ALL
