WITH formed AS (
    SELECT *, regexp_replace(lower(actividad), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS form
    FROM order_history WHERE numero_otm LIKE 'M%'
),
common AS (SELECT form AS beginning FROM formed WHERE form <> '' GROUP BY form HAVING count(DISTINCT numero_otm) >= 3),
longest AS (
    SELECT form, arg_max(beginning, length(beginning)) AS beginning
    FROM (SELECT DISTINCT form FROM formed) JOIN common ON starts_with(form, beginning)
    WHERE NOT regexp_matches(substring(form, length(beginning) + 1, 1), '[\pL\pN\pM]')
    GROUP BY form
),
renamed AS (SELECT * REPLACE (coalesce(beginning, form) AS actividad) FROM formed LEFT JOIN longest USING (form))
SELECT src_id, typed.actividad, canonical.actividad AS canonical_activity, canonical.reason, canonical.origin,
       typed.reason AS previous_reason
FROM ${imputed_reschedules} typed
JOIN (WITH order_history AS (FROM renamed) FROM ${imputed_reschedules}) canonical USING (src_id)
