WITH reschedules AS (SELECT *, date_trunc('month', recorded_at)::DATE AS month_start FROM ${reschedule_rows}),
members AS (
    SELECT month_start, given_reason, 'activity' AS origin, actividad AS group_value FROM reschedules
    UNION ALL
    SELECT month_start, given_reason, 'status', estado_actividad FROM reschedules
),
modes AS (
    SELECT need.origin, need.group_value, need.month_start, voter.given_reason AS reason
    FROM (SELECT DISTINCT origin, group_value, month_start FROM members WHERE given_reason IS NULL) need
    JOIN members voter
        ON voter.origin = need.origin AND voter.group_value = need.group_value AND voter.month_start < need.month_start
    WHERE voter.given_reason IS NOT NULL
    GROUP BY need.origin, need.group_value, need.month_start, voter.given_reason
    QUALIFY row_number() OVER (
        PARTITION BY need.origin, need.group_value, need.month_start ORDER BY count(*) DESC, voter.given_reason
    ) = 1
)
SELECT
    r.src_id, r.month_start, coalesce(a.reason, s.reason) AS reason,
    coalesce(a.origin, s.origin, 'unresolved') AS origin
FROM reschedules r
LEFT JOIN modes a ON a.origin = 'activity' AND a.group_value = r.actividad AND a.month_start = r.month_start
LEFT JOIN modes s ON s.origin = 'status' AND s.group_value = r.estado_actividad AND s.month_start = r.month_start
WHERE r.given_reason IS NULL
