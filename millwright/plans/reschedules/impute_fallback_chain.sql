WITH reschedules AS ${reschedule_rows},
members AS (
    SELECT src_id, given_reason, 1 AS fill_level, codigo_interno AS key_1, actividad AS key_2 FROM reschedules
    UNION ALL SELECT src_id, given_reason, 2, nombre_faena, actividad FROM reschedules
    UNION ALL SELECT src_id, given_reason, 3, actividad, '' FROM reschedules
    UNION ALL SELECT src_id, given_reason, 4, estado_actividad, '' FROM reschedules
),
modes AS (
    SELECT fill_level, key_1, key_2, given_reason AS reason, count(*) AS votes
    FROM members
    WHERE given_reason IS NOT NULL
    GROUP BY fill_level, key_1, key_2, given_reason
    QUALIFY row_number() OVER (PARTITION BY fill_level, key_1, key_2 ORDER BY count(*) DESC, given_reason) = 1
),
fills AS (
    SELECT src_id, given_reason AS reason, 0 AS fill_level, NULL::BIGINT AS votes
    FROM reschedules
    WHERE given_reason IS NOT NULL
    UNION ALL
    SELECT src_id, reason, fill_level, votes FROM members JOIN modes USING (fill_level, key_1, key_2)
)
SELECT src_id, reason, fill_level, votes
FROM reschedules LEFT JOIN fills USING (src_id)
QUALIFY row_number() OVER (PARTITION BY src_id ORDER BY fill_level) = 1
