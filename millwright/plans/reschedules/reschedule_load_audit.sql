WITH reschedules AS (
    SELECT *, (SELECT count(*) FROM orden_man WHERE otm_desc = r.numero_otm) AS n_ids FROM ${imputed_reschedules} r
)
SELECT 'source' AS metric, count(*) AS n_rows FROM order_history
UNION ALL SELECT 'other_orders', count(*) FROM order_history WHERE coalesce(numero_otm, '') NOT LIKE 'M%'
UNION ALL SELECT 'first_rows', count(DISTINCT numero_otm) FROM order_history WHERE numero_otm LIKE 'M%'
UNION ALL SELECT 'extracted', count(*) FROM reschedules
UNION ALL SELECT 'given', count(*) FROM reschedules WHERE origin = 'given'
UNION ALL SELECT 'from_activity', count(*) FROM reschedules WHERE origin = 'activity'
UNION ALL SELECT 'from_status', count(*) FROM reschedules WHERE origin = 'status'
UNION ALL SELECT 'unresolved', count(*) FROM reschedules WHERE origin = 'unresolved'
UNION ALL SELECT 'orphans', count(reason) FROM reschedules WHERE n_ids = 0
UNION ALL SELECT 'extra_copies', coalesce(sum(n_ids - 1), 0)::BIGINT FROM reschedules WHERE reason NOTNULL AND n_ids > 0
UNION ALL SELECT 'reasons', count(DISTINCT reason) FROM reschedules
UNION ALL SELECT 'facts', count(*) FROM ${reschedule_star_load}
