WITH orders AS (
    SELECT
        numero_otm LIKE 'R%' AS is_repair, first(codigo_interno ORDER BY recorded_at, src_id) AS codigo_interno,
        min(recorded_at)::DATE AS day, min(start) AS first_start, max(start) AS last_start
    FROM (SELECT *, nullif(nullif(fecha_inicio::DATE, '1970-01-01'), '2099-12-31') AS start FROM order_history)
    WHERE numero_otm LIKE 'M%' OR numero_otm LIKE 'R%'
    GROUP BY numero_otm
),
postponed AS (
    SELECT *, day - (row_number() OVER (PARTITION BY codigo_interno ORDER BY day))::INT AS spell
    FROM (
        SELECT DISTINCT codigo_interno, unnest(range(first_start, last_start, INTERVAL 1 DAY))::DATE AS day
        FROM orders WHERE NOT is_repair
    )
),
spells AS (
    SELECT codigo_interno, sum(days)::BIGINT AS all_days, count(*) AS n_spells, max(days) AS longest
    FROM (SELECT codigo_interno, count(*) AS days FROM postponed GROUP BY codigo_interno, spell)
    GROUP BY codigo_interno
)
SELECT
    codigo_interno, coalesce(max(all_days), 0) AS postponed_days, coalesce(max(n_spells), 0) AS n_spells,
    coalesce(max(longest), 0) AS longest_spell_days, count(*) FILTER (is_repair) AS n_repairs,
    count(spell) FILTER (is_repair) AS n_repairs_while_postponed
FROM orders LEFT JOIN postponed USING (codigo_interno, day) LEFT JOIN spells USING (codigo_interno)
WHERE codigo_interno IS NOT NULL
GROUP BY codigo_interno
