SELECT
    actividad, count(*) AS n_measured,
    quantile_disc(slip, 0.5) AS p50_days, quantile_disc(slip, 0.9) AS p90_days, quantile_disc(slip, 0.99) AS p99_days
FROM (SELECT actividad, fecha_inicio::DATE - fecha_original::DATE AS slip FROM ${reschedule_rows})
WHERE slip IS NOT NULL
GROUP BY actividad
