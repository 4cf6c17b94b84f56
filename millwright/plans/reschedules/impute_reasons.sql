SELECT src_id, numero_otm, reason, origin FROM ${imputed_reschedules}
