SELECT src_id, numero_otm, fecha_inicio, reason, if(reason IS NULL, 'no_reason', 'unknown_order') AS cause
FROM ${imputed_reschedules} r
WHERE reason IS NULL OR NOT EXISTS (SELECT 1 FROM orden_man WHERE otm_desc = r.numero_otm)
