WITH reasons AS (
    SELECT
        reason, count(*) AS n,
        count(*) FILTER (origin = 'given') AS n_given,
        count(*) FILTER (origin = 'activity') AS n_from_activity,
        count(*) FILTER (origin = 'status') AS n_from_status
    FROM ${imputed_reschedules}
    WHERE reason IS NOT NULL
    GROUP BY reason
)
SELECT
    reason, n_given, n_from_activity, n_from_status,
    n_given / sum(n_given) OVER () AS share_before, n / sum(n) OVER () AS share_after
FROM reasons
