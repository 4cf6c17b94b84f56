WITH voters AS (SELECT * FROM ${reschedule_rows} WHERE given_reason IS NOT NULL),
tally AS (
    SELECT 'activity' AS origin, actividad AS group_value, given_reason, count(*) AS votes FROM voters GROUP BY ALL
    UNION ALL
    SELECT 'status', estado_actividad, given_reason, count(*) FROM voters GROUP BY ALL
),
recounts AS (
    SELECT
        origin, group_value, hidden.given_reason AS hidden_reason, rival.given_reason AS rival_reason,
        rival.votes - (rival.given_reason = hidden.given_reason)::INT AS votes
    FROM tally hidden JOIN tally rival USING (origin, group_value)
),
guesses AS (
    SELECT origin, group_value, hidden_reason, min({'deficit': -votes, 'reason': rival_reason}).reason AS guess
    FROM recounts
    WHERE votes > 0
    GROUP BY origin, group_value, hidden_reason
),
tests AS (
    SELECT
        v.actividad, coalesce(a.origin, s.origin, 'unresolved') AS origin,
        coalesce(a.guess, s.guess) = v.given_reason AS correct
    FROM voters v
    LEFT JOIN guesses a ON a.origin = 'activity' AND a.group_value = v.actividad AND a.hidden_reason = v.given_reason
    LEFT JOIN guesses s
        ON s.origin = 'status' AND s.group_value = v.estado_actividad AND s.hidden_reason = v.given_reason
)
SELECT actividad, origin, count(*) AS n_tested, count(*) FILTER (correct) AS n_correct, n_correct / n_tested AS accuracy
FROM tests
GROUP BY actividad, origin
