WITH voters AS (SELECT * FROM ${reschedule_rows} WHERE given_reason IS NOT NULL),
tally AS (
    SELECT 'activity' AS group_kind, actividad AS group_value, given_reason, count(*) AS votes FROM voters GROUP BY ALL
    UNION ALL
    SELECT 'status', estado_actividad, given_reason, count(*) FROM voters GROUP BY ALL
)
SELECT
    group_kind, group_value, first(given_reason ORDER BY votes DESC, given_reason) AS mode_reason,
    max(votes) AS mode_votes, sum(votes)::BIGINT AS total_votes
FROM tally
WHERE group_value IS NOT NULL
GROUP BY ALL
